"""``python -m wardline.llm JOB FOLDER --save PATH`` runs one job on a corpus folder and writes its result."""

import argparse
from collections.abc import Sequence

from wardline.llm import jobs
from wardline.session import build_session
from wardline.sources.scratch import scratch_scope

COMMANDS = (
    jobs.toxicity_scores,
    jobs.quality_selection,
    jobs.benchmark_overlap,
    jobs.near_duplicate_groups,
    jobs.repeated_lines,
    jobs.repeated_passages,
    jobs.token_lengths,
    jobs.encoding_digests,
    jobs.embedding_neighbours,
    jobs.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="wardline.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", help="the folder that holds the corpus's tables"
        )
        subparser.add_argument(
            "--save",
            required=True,
            metavar="PATH",
            help="a new path for the result, as Parquet",
        )
        subparser.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
        if job is jobs.stored_tokens:
            subparser.add_argument(
                "--output", required=True, help="a new folder for the token store"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    path = options.pop("save")
    spark = build_session(options.pop("master"))
    with scratch_scope():
        job(spark, **options).write.parquet(path)


if __name__ == "__main__":
    main()
