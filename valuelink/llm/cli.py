"""Command-line interface for the corpus jobs: ``python -m valuelink.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import logging
from collections.abc import Sequence

from valuelink.llm import queries
from valuelink.session import build_session

log = logging.getLogger(__name__)

JOBS = (
    queries.main_texts,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.document_licences,
    queries.document_secrets,
    queries.redacted_texts,
    queries.collapsed_texts,
    queries.top_collocations,
    queries.language_model_scores,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet. Fails if the output directory already exists."""
    parser = argparse.ArgumentParser(
        prog="valuelink.llm", description="Prepare a corpus for language models."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    args.job(build_session(), args.input).write.parquet(args.output)
    log.info("The result of %s is in %s", args.job.__name__, args.output)
