"""Saved API responses: the hand-written edge cases, file variants and strict reading."""

from __future__ import annotations

import json
import os

import pytest

from corpusmill.plans import clean

# Made-up questions and answers covering acceptance, score ties, revisions,
# a missing accepted answer, an unanswered question and an orphan answer.
QUESTIONS = {"items": [
    {"question_id": 1, "title": "Accepted wins", "body": "<p>q1</p>", "tags": ["dbt", "sql"], "accepted_answer_id": 12, "last_activity_date": 100},
    {"question_id": 2, "title": "Score tie", "body": "<p>q2</p>", "tags": ["dbt"], "last_activity_date": 100},
    {"question_id": 3, "title": "Unanswered", "body": "<p>q3</p>", "tags": ["dbt"], "last_activity_date": 100},
    {"question_id": 4, "title": "Old title", "body": "<p>q4</p>", "tags": ["dbt"], "last_activity_date": 100},
    {"question_id": 4, "title": "Edited title", "body": "<p>q4</p>", "tags": ["dbt"], "last_activity_date": 200},
    {"question_id": 5, "title": "Accepted answer missing", "tags": ["dbt"], "accepted_answer_id": 59, "last_activity_date": 100},
], "has_more": False}
ANSWERS = {"items": [
    {"answer_id": 11, "question_id": 1, "score": 9, "body": "a11", "last_activity_date": 100},
    {"answer_id": 12, "question_id": 1, "score": 1, "body": "a12", "last_activity_date": 100},
    {"answer_id": 22, "question_id": 2, "score": 3, "body": "a22", "last_activity_date": 100},
    {"answer_id": 21, "question_id": 2, "score": 3, "body": "a21", "last_activity_date": 100},
    {"answer_id": 41, "question_id": 4, "score": 0, "body": "a41", "last_activity_date": 100},
    {"answer_id": 51, "question_id": 5, "body": "a51", "last_activity_date": 100},
    {"answer_id": 52, "question_id": 5, "score": -2, "body": "a52", "last_activity_date": 100},
    {"answer_id": 91, "question_id": 9, "score": 5, "body": "a91", "last_activity_date": 100},
], "has_more": False}
EXPECTED = [
    {"question_id": 1, "title": "Accepted wins", "question_body": "<p>q1</p>", "response_body": "a12"},
    {"question_id": 2, "title": "Score tie", "question_body": "<p>q2</p>", "response_body": "a21"},
    {"question_id": 4, "title": "Edited title", "question_body": "<p>q4</p>", "response_body": "a41"},
    {"question_id": 5, "title": "Accepted answer missing", "question_body": None, "response_body": "a52"},
]


def save(root, tag, questions, answers, dump=lambda d: json.dumps(d, indent=2)):
    folder = os.path.join(root, "input", tag)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "questions.json"), "w", encoding="utf-8") as f:
        f.write(questions if isinstance(questions, str) else dump(questions))
    with open(os.path.join(folder, "answers.json"), "w", encoding="utf-8") as f:
        f.write(answers if isinstance(answers, str) else dump(answers))


def cleaned(spark, target):
    lines = []
    for name in sorted(os.listdir(target)):
        if name.endswith(".json"):
            with open(os.path.join(target, name), encoding="utf-8") as f:
                lines.extend(json.loads(line) for line in f if line.strip())
    return sorted(lines, key=lambda d: d["question_id"])


def test_edge_fixture_pretty_printed(spark, tmp_path):
    root = str(tmp_path)
    save(root, "dbt", QUESTIONS, ANSWERS)
    target = clean.run_clean_files(spark, root, "ana", "dbt")
    got = cleaned(spark, target)
    assert got == EXPECTED
    assert all(list(d) == ["question_id", "title", "question_body", "response_body"] for d in got)


def test_edge_fixture_minified(spark, tmp_path):
    root = str(tmp_path)
    save(root, "dbt", QUESTIONS, ANSWERS, dump=json.dumps)
    assert cleaned(spark, clean.run_clean_files(spark, root, "ana", "dbt")) == EXPECTED


def test_two_envelopes_as_lines(spark, tmp_path):
    root = str(tmp_path)
    q1 = {"items": QUESTIONS["items"][:3], "has_more": True}
    q2 = {"items": QUESTIONS["items"][3:], "has_more": False}
    save(root, "dbt", json.dumps(q1) + "\n" + json.dumps(q2) + "\n", json.dumps(ANSWERS) + "\n")
    assert cleaned(spark, clean.run_clean_files(spark, root, "ana", "dbt", layout="lines")) == EXPECTED


def test_empty_items_clears_earlier_output(spark, tmp_path):
    root = str(tmp_path)
    save(root, "dbt", QUESTIONS, ANSWERS)
    clean.run_clean_files(spark, root, "ana", "dbt")
    save(root, "dbt", {"items": []}, {"items": []})
    target = clean.run_clean_files(spark, root, "ana", "dbt")
    assert cleaned(spark, target) == []


@pytest.mark.parametrize(
    "questions",
    [
        '{"items": [{"question_id": 1, "title": "cut off',
        json.dumps({"error_id": 502, "error_name": "throttle_violation", "error_message": "made up"}),
        json.dumps(QUESTIONS["items"]),
    ],
    ids=["truncated", "error_envelope", "bare_array"],
)
def test_unreadable_input_fails_and_keeps_output(spark, tmp_path, questions):
    root = str(tmp_path)
    save(root, "dbt", QUESTIONS, ANSWERS)
    target = clean.run_clean_files(spark, root, "ana", "dbt")
    save(root, "dbt", questions, ANSWERS)
    with pytest.raises(Exception):
        clean.run_clean_files(spark, root, "ana", "dbt")
    assert cleaned(spark, target) == EXPECTED


@pytest.mark.parametrize("tag", ["c#", "c++", ".net"])
def test_awkward_tags_round_trip(spark, tmp_path, tag):
    root = str(tmp_path)
    save(root, tag, QUESTIONS, ANSWERS)
    target = clean.run_clean_files(spark, root, "ana", tag)
    assert target.endswith(f"/cleaned/ana/{tag}")
    assert cleaned(spark, target) == EXPECTED
