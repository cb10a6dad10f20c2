"""Run one corpus operator from a Parquet table to a new Parquet folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from centavo.cli import session
from centavo.llm import language_id, pieces, quality
from centavo.llm.chat import format_chats
from centavo.llm.exact_dedup import drop_copies
from centavo.llm.html_extraction import extract_main_text
from centavo.llm.jaccard_join import drop_near_copies, similarity_classes
from centavo.llm.line_dedup import remove_boilerplate_lines
from centavo.llm.minhash import SimilarityConfig
from centavo.llm.packing import pack_documents
from centavo.llm.substring_dedup import remove_repeats


def identify_languages(docs: DataFrame, labelled: str) -> DataFrame:
    """Train a classifier on the Parquet table at `labelled` and add each document's language."""
    return language_id.identify(
        docs, language_id.train(docs.sparkSession.read.parquet(labelled))
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Omitted options fall back to the operator's defaults."""
    parser = argparse.ArgumentParser(prog="python -m centavo.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, operator: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument("input", help="the Parquet table to read")
        subparser.add_argument("output", help="a new folder for the result")
        return subparser

    add_command("extract", extract_main_text, "the main text of web pages")
    add_command(
        "format-chats", format_chats, "transcripts with loss masks from chat event logs"
    )
    add_command("dedup-exact", drop_copies, "keep one of each group of equal texts")
    add_command(
        "measure",
        quality.build_ledger,
        "a ledger of quality measurements and failed rules",
    )
    for policy_parser in (
        add_command(
            "judge", quality.apply_policy, "apply a quality policy to a ledger"
        ),
        add_command(
            "ablate", quality.ablations, "what each rule of a policy costs on a ledger"
        ),
    ):
        policy_parser.add_argument(
            "--policy", type=quality.policy_version, metavar="VERSION"
        )
    for similarity_parser in (
        add_command(
            "dedup-near", drop_near_copies, "keep one of each class of similar texts"
        ),
        add_command(
            "link-near", similarity_classes, "each document's class and number of links"
        ),
    ):
        similarity_parser.add_argument(
            "--threshold", dest="similarity", type=lambda x: SimilarityConfig(float(x))
        )

    lines_parser = add_command(
        "dedup-lines", remove_boilerplate_lines, "drop the lines that a site repeats"
    )
    lines_parser.add_argument("--host", help="the column that names the site")
    lines_parser.add_argument("--max-ratio", type=float)
    lines_parser.add_argument("--min-pages", type=int)
    passages_parser = add_command(
        "dedup-passages", remove_repeats, "cut passages that occurred before"
    )
    passages_parser.add_argument("--min-words", type=int)
    identify_parser = add_command(
        "identify", identify_languages, "the language of each document"
    )
    identify_parser.add_argument(
        "labelled", help="a Parquet table of `text` and `lang` to learn from"
    )
    add_command("encode", pieces.encode, "texts to SentencePiece ids").add_argument(
        "model_file"
    )
    add_command("decode", pieces.decode, "SentencePiece ids to texts").add_argument(
        "model_file"
    )
    pack_parser = add_command(
        "pack", pack_documents, "lay related documents into training sequences"
    )
    pack_parser.add_argument("tokenizer_file")
    pack_parser.add_argument(
        "end_id", type=int, help="the id that follows each document"
    )
    pack_parser.add_argument("--window", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    operator, input_path, output_path = map(
        arguments.pop, ("operator", "input", "output")
    )
    operator(session().read.parquet(input_path), **arguments).write.parquet(output_path)


if __name__ == "__main__":
    main()
