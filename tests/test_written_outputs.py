"""Jobs that write: what they stored, and what they left alone."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from corpusmill import submit_clean
from corpusmill.plans import clean, profiles
from corpusmill.sources import sinks


def as_set(df) -> set[tuple]:
    rows = [tuple(r) for r in df.select("tag", "question_id", "title", "question_body", "response_body").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_all_tags_as_json_keep_null_fields(spark, data_root, scratch_dir):
    data_dir = str(data_root / "odd")
    clean.run_clean_all_tags(spark, data_dir, scratch_dir + "/all")
    clean.run_clean_all_tags(spark, data_dir, scratch_dir + "/all", ["dbt"])
    lines = [json.loads(line) for f in Path(scratch_dir, "all").glob("tag=*/*.json") for line in f.open(encoding="utf-8")]
    assert len(lines) == clean.clean_all_tags(spark, data_dir).count()
    assert all(list(d) == ["question_id", "title", "question_body", "response_body"] for d in lines)
    assert any(None in d.values() for d in lines)


def test_quarantine_is_stored(spark, sf, scratch_dir):
    path = scratch_dir + "/quarantine"
    flagged = profiles.quarantine_posts(spark, sf, path).count()
    assert profiles.quarantine_posts(spark, sf, path).count() == flagged == spark.read.parquet(path).count() > 0


def test_submitted_clean_job(spark, scratch_dir):
    folder = Path(scratch_dir, "input", "dbt")
    folder.mkdir(parents=True)
    args = ["--env", "local", "--root", scratch_dir, "--user", "ana", "--tag", "dbt"]
    (folder / "questions.json").write_text('{"items": [{"question_id": 1, "title": "t"}]}')
    with pytest.raises(Exception, match="answers.json"):
        submit_clean.main(args)
    (folder / "answers.json").write_text('{"items": [{"answer_id": 2, "question_id": 1, "body": "a"}]}')
    submit_clean.main(args)
    assert as_set(sinks.read_tag_documents(spark, scratch_dir, "ana", ["dbt"])) == {("dbt", 1, "t", None, "a")}
    assert submit_clean.arguments(["--env", "x", "--root", "r", "--user", "u"]).tag == "python-polars"
