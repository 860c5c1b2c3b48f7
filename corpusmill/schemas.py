"""Fixed schemas of every input and output.

Inputs are read with these schemas instead of inferred ones: inference costs an
extra scan and silently drops optional fields that happen to be absent.
"""

from pyspark.sql import types as T

OWNER = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("reputation", T.IntegerType()),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("accepted_answer_id", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("answer_count", T.IntegerType()),
        T.StructField("is_answered", T.BooleanType()),
        T.StructField("creation_date", T.LongType()),
        T.StructField("last_activity_date", T.LongType()),
        T.StructField("owner", OWNER),
        T.StructField("link", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ANSWERS = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("is_accepted", T.BooleanType()),
        T.StructField("creation_date", T.LongType()),
        T.StructField("last_activity_date", T.LongType()),
        T.StructField("owner", OWNER),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

RAW_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

TAG_CATALOG = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("synonyms", T.ArrayType(T.StringType())),
        T.StructField("is_moderator_only", T.BooleanType()),
        T.StructField("has_wiki", T.BooleanType()),
        T.StructField("api_count", T.LongType()),
        T.StructField("last_activity_date", T.LongType()),
    ]
)

FETCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("from_date", T.LongType()),
        T.StructField("to_date", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PROBES = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("target_question_id", T.LongType()),
    ]
)

TABLES = {
    "questions": QUESTIONS,
    "answers": ANSWERS,
    "raw_pages": RAW_PAGES,
    "tag_catalog": TAG_CATALOG,
    "fetch_requests": FETCH_REQUESTS,
    "probes": PROBES,
}

# One item of an API response. Questions and answers share the post fields;
# the parser applies it per kind and keeps only the fields of that kind.
API_ITEM = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("answer_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("accepted_answer_id", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("is_accepted", T.BooleanType()),
        T.StructField("is_answered", T.BooleanType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("answer_count", T.IntegerType()),
        T.StructField("creation_date", T.LongType()),
        T.StructField("last_activity_date", T.LongType()),
        T.StructField("owner", OWNER),
        T.StructField("link", T.StringType()),
    ]
)

# The envelope every API response is wrapped in.
ENVELOPE = T.StructType(
    [
        T.StructField("items", T.ArrayType(API_ITEM)),
        T.StructField("has_more", T.BooleanType()),
        T.StructField("quota_max", T.IntegerType()),
        T.StructField("quota_remaining", T.IntegerType()),
        T.StructField("backoff", T.IntegerType()),
        T.StructField("error_id", T.IntegerType()),
        T.StructField("error_name", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

# A cleaned document, the unit of the corpus.
DOCUMENT = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("question_body", T.StringType()),
        T.StructField("response_body", T.StringType()),
    ]
)

DOCUMENT_COLUMNS = [f.name for f in DOCUMENT.fields]
