"""The clean job as a program, for ``spark-submit`` or ``python -m corpusmill.submit_clean``.

Cleans one tag from its saved API responses, ``{root}/input/{tag}/questions.json``
and ``answers.json``, into ``{root}/cleaned/{user}/{tag}``. A missing or unreadable
file fails the job and leaves the earlier documents as they are.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from corpusmill.plans import clean


def arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Clean one tag's saved questions and answers into documents.")
    parser.add_argument("--env", required=True, help="'local' runs on this machine, any other name on the submitting cluster")
    parser.add_argument("--root", required=True, help="folder that holds input/ and gets cleaned/")
    parser.add_argument("--user", required=True, help="whose documents to replace")
    parser.add_argument("--tag", default=clean.DEFAULT_TAG)
    parser.add_argument("--layout", choices=["document", "lines"], default="document",
                        help="one response per file, or one per line")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> str:
    """Run the job and return the folder written."""
    args = arguments(argv)
    builder = SparkSession.builder.appName(f"clean {args.tag} ({args.env})")
    if args.env == "local":
        builder = builder.master("local[*]")
    return clean.run_clean_files(builder.getOrCreate(), args.root, args.user, args.tag, layout=args.layout)


if __name__ == "__main__":
    main()
