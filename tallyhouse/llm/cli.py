"""Apply a corpus operator to Parquet tables and write a new one: ``python -m tallyhouse.llm <job> --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm import (
    chat,
    decontamination,
    language,
    near_duplicates,
    packing,
    quality,
    search,
    toxicity,
)
from tallyhouse.llm.lexicon import learn_lexicon
from tallyhouse.llm.repeats import drop_repeated_text
from tallyhouse.llm.tokens import tokenize_documents
from tallyhouse.llm.url_filter import ALLOW, Rule, apply_url_rules
from tallyhouse.session import build_session


def languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Identify each document's language using profiles learned from the labelled examples."""
    return language.identify_languages(docs, language.learn_profiles(examples))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a toxicity score using the basic lexicon and one learned from the labels."""
    return toxicity.score_toxicity(
        docs, toxicity.BASIC_LEXICON | learn_lexicon(docs, labels)
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality score using a discriminant fitted on the labels."""
    docs_with_stats = quality.with_statistics(docs)
    examples = docs_with_stats.select("doc_id", "statistics").join(
        labels.select("doc_id", "quality").distinct(), "doc_id"
    )
    return quality.score_quality(docs_with_stats, quality.fit_discriminant(examples))


def filter_urls(pages: DataFrame, rules_file: str) -> DataFrame:
    """Keep the pages that no rule blocks. Each line of the file is a rule such as: block example.org /private/"""
    with open(rules_file, encoding="utf-8") as lines:
        classified = apply_url_rules(
            pages, (Rule(*line.split()) for line in lines if line.strip())
        )
    return classified.filter(classified.verdict == ALLOW)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    groups = near_duplicates.find_near_duplicates(docs, shingle_words, min_percent)
    return near_duplicates.deduplicate_by_group(docs, groups)


def cut_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove repeated passages from the documents."""
    return drop_repeated_text(docs, min_length)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, passage: int = 80
) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage from one."""
    items = decontamination.with_passages(benchmark, passage)
    return decontamination.drop_leaks(docs, items, decontamination.Tolerance(edit_rate))


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, one per row."""
    token_chunks = tokenize_documents(
        docs, Tokenizer.from_file(tokenizer_file), end_id, length
    )
    return packing.assemble_sequences(packing.pack(token_chunks, length))


def format_chats(turns: DataFrame) -> DataFrame:
    """Render conversations as training text with a loss mask."""
    return chat.format_conversations(turns)


def nearest(queries: DataFrame, candidates: DataFrame, count: int = 5) -> DataFrame:
    """Find the top-k candidates for each query by inner product."""
    return search.top_k(queries, candidates, count)


# Each job's signature defines its CLI arguments: DataFrames are passed as paths, and parameters with defaults as options.
_JOBS = (
    languages,
    score_toxicity,
    score_quality,
    filter_urls,
    drop_near_duplicates,
    cut_repeats,
    decontaminate,
    pack,
    format_chats,
    nearest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Fails if the output directory already exists."""
    args = vars(_build_parser().parse_args(argv))
    job, output = args.pop("job"), args.pop("output")
    spark = build_session(f"tallyhouse-{job.__name__}")
    tables = {
        name: spark.read.parquet(path)
        for name, path in args.items()
        if job.__annotations__[name] is DataFrame
    }
    job(**args | tables).write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            arg_type = parameter.annotation
            default = parameter.default
            if arg_type is DataFrame:
                command.add_argument(name, help="Parquet file or folder")
            elif default is parameter.empty:
                command.add_argument(name, type=arg_type)
            else:
                command.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=arg_type,
                    default=default,
                    help=f"else {default}",
                )
        command.add_argument("output", help="new folder for the result")
    return parser
