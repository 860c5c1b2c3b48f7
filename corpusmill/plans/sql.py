"""Reference SQL shared by the jobs' DuckDB cross-checks.

Each job module keeps the full statement of what it computes as a top-level
constant; these fragments are the parts many of them share. The views they
read are the landed tables under their own names (``questions``,
``answers``, ...).
"""


def latest_questions_cte(source: str = "questions", by_tag: bool = False, name: str = "latest_q") -> str:
    """Newest question revision per question_id, or per (tag, question_id)."""
    keys = "tag, question_id" if by_tag else "question_id"
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {keys}
      ORDER BY last_activity_date DESC NULLS LAST, title DESC NULLS LAST,
               body DESC NULLS LAST, accepted_answer_id DESC NULLS LAST) AS revision
    FROM {source} WHERE question_id IS NOT NULL) WHERE revision = 1)"""


def latest_answers_cte(source: str = "answers", name: str = "latest_a") -> str:
    """Newest answer revision per answer_id among rows with both ids."""
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY answer_id
      ORDER BY last_activity_date DESC NULLS LAST, body DESC NULLS LAST,
               score DESC NULLS LAST, question_id DESC NULLS LAST) AS revision
    FROM {source} WHERE answer_id IS NOT NULL AND question_id IS NOT NULL) WHERE revision = 1)"""


def chosen_cte(questions: str = "latest_q", answers: str = "latest_a", name: str = "chosen") -> str:
    """The chosen answer per question row (accepted, else best scored)."""
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT q.*, a.answer_id, a.body AS response_body, a.score AS answer_score,
           coalesce(a.answer_id = q.accepted_answer_id, false) AS by_acceptance,
           row_number() OVER (
             PARTITION BY q.tag, q.question_id
             ORDER BY coalesce(a.answer_id = q.accepted_answer_id, false) DESC,
                      a.score DESC NULLS LAST, a.answer_id) AS choice
    FROM {questions} q JOIN {answers} a ON q.question_id = a.question_id) WHERE choice = 1)"""


def landed_cte(table: str, cutoff: str, name: str) -> str:
    """Rows of ``table`` landed by a UTC cutoff such as '2025-03-01 00:00:00+00'."""
    return f"""
{name} AS (SELECT * FROM {table} WHERE fetched_at <= TIMESTAMPTZ '{cutoff}')"""


def all_tags_documents_sql(cutoff: str | None = None) -> str:
    """Documents per (tag, question_id), optionally from rows landed by a cutoff."""
    if cutoff is None:
        sources = ""
        q, a = "questions", "answers"
    else:
        sources = landed_cte("questions", cutoff, "q_src") + "," + landed_cte("answers", cutoff, "a_src") + ","
        q, a = "q_src", "a_src"
    return f"""WITH {sources}
{latest_questions_cte(q, by_tag=True)},
{latest_answers_cte(a)},
{chosen_cte()}
SELECT tag, question_id, title, body AS question_body, response_body FROM chosen"""
