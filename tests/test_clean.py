"""The clean jobs against their reference SQL on the landed tables."""

from __future__ import annotations

import pytest

from corpusmill.plans import clean
from tests.compare import assert_same

CASES = [
    ("clean_tag", clean.clean_tag, clean.CLEAN_TAG_SQL),
    ("clean_all_tags", clean.clean_all_tags, clean.CLEAN_ALL_TAGS_SQL),
    ("clean_as_of", clean.clean_as_of, clean.CLEAN_AS_OF_SQL),
    ("clean_tag_keep_unanswered", clean.clean_tag_keep_unanswered, clean.CLEAN_TAG_KEEP_UNANSWERED_SQL),
    ("clean_tag_all_answers", clean.clean_tag_all_answers, clean.CLEAN_TAG_ALL_ANSWERS_SQL),
    ("best_answer_per_question", clean.best_answer_per_question, clean.BEST_ANSWER_PER_QUESTION_SQL),
    ("merge_tag_corpora", clean.merge_tag_corpora, clean.MERGE_TAG_CORPORA_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, scale):
    data_dir = str(data_root / scale)
    n = assert_same(job(spark, data_dir), data_dir, sql)
    assert n > 0
