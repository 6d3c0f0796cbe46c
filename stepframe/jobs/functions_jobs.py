"""Template, notification, model-call and declared-function jobs over the main dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import udfs
from ..functions.strings import WHITE_SPACE
from ..functions.templates import render
from ..operators import inference
from ..plans.pipeline import run_steps
from ..plans.steps import StepContext
from ..session import load, workspace_dir

ALLOWED_DOMAINS = ("example.com", "example.org")  # domains the dry-run sender accepts
TEMPLATE = "Hi {{name}}, account {{account_id}} has {{stock}} in {{city}}. {{missing}} {{ name }}"
SUBJECT = "Update for {{name}}"
BODY = "Account {{account_id}}: {{stock}} items"


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "dataset_rows")


def render_template(spark: SparkSession, base: str) -> DataFrame:
    """One rendered message per row; unknown and malformed placeholders stay as written."""
    df = _rows(spark, base)
    return df.select("row_id", render(TEMPLATE, df.columns).alias("message"))


RENDER_TEMPLATE_SQL = """
SELECT row_id, 'Hi ' || coalesce(name, 'None') || ', account ' || coalesce(CAST(account_id AS VARCHAR), 'None') || ' has '
  || coalesce(CAST(stock AS VARCHAR), 'None') || ' in ' || coalesce(city, 'None') || '. {{missing}} {{ name }}' AS message
FROM dataset_rows
"""


def message_prepare(spark: SparkSession, base: str) -> DataFrame:
    """Recipients parsed from email, rendered subject and body, or an error without recipients."""
    df = _rows(spark, base)
    out = inference.prepare_messages(df, "email", SUBJECT, BODY)
    return out.select("row_id", "recipients", "subject", "body", "error")


_RECIPIENTS = (
    f"list_filter(list_transform(string_split(email, ','), lambda x: regexp_replace(regexp_replace(x, '^{WHITE_SPACE}+', ''), "
    f"'{WHITE_SPACE}+$', '')), lambda x: x <> '')"
)

MESSAGE_PREPARE_SQL = f"""
WITH r AS (SELECT *, coalesce({_RECIPIENTS}, []) AS recipients FROM dataset_rows)
SELECT row_id, recipients, 'Update for ' || coalesce(name, 'None') AS subject,
  'Account ' || CAST(account_id AS VARCHAR) || ': ' || coalesce(CAST(stock AS VARCHAR), 'None') || ' items' AS body,
  CASE WHEN len(recipients) = 0 THEN '[error: recipient is required]' END AS error
FROM r
"""


def message_deliver(spark: SparkSession, base: str) -> DataFrame:
    """Deliver each (row_id, ingested_at) message once through the dry-run sender; one status per message."""
    df = _rows(spark, base)
    prepared = inference.prepare_messages(df, "email", SUBJECT, BODY)
    ledger = f"{workspace_dir(spark, 'delivery-ledger')}/ledger"
    return inference.deliver(prepared, ["row_id", "ingested_at"], lambda: inference.DomainAllowListSender(ALLOWED_DOMAINS), ledger)


MESSAGE_DELIVER_SQL = f"""
WITH m AS (SELECT row_id, ingested_at, any_value(email) AS email FROM dataset_rows GROUP BY row_id, ingested_at),
r AS (SELECT row_id, ingested_at, coalesce({_RECIPIENTS}, []) AS recipients FROM m)
SELECT row_id, ingested_at, CASE WHEN len(recipients) = 0 THEN '[error: recipient is required]'
  WHEN list_bool_and(list_transform(recipients, lambda x: lower(x) LIKE '%@example.com' OR lower(x) LIKE '%@example.org')) THEN 'sent'
  ELSE '[error: rejected]' END AS status
FROM r
"""


ACCOUNT_DIGEST = [
    {"id": "accounts", "type": "groupby", "config": {"group_by": ["account_id"], "aggregations": [
        {"function": "rows", "alias": "n"}, {"column": "email", "function": "max", "alias": "email"}]}},
    {"id": "busiest", "type": "sort", "depends_on": ["accounts"], "config": {"columns": ["n", "account_id"], "descending": [True, False]}},
    {"id": "top", "type": "limit", "depends_on": ["busiest"], "config": {"n": 100}},
    {"id": "line", "type": "ai", "depends_on": ["top"], "config": {"prompt_template": "Account {{account_id}} has {{n}} rows"}},
    {"id": "mail", "type": "notification", "depends_on": ["line"], "config": {"recipient_column": "email", "message_template": "{{ai_result}}"}},
]


def account_digest(spark: SparkSession, base: str) -> DataFrame:
    """The 100 busiest accounts, a line about each by the offline model client, and whether its message went out."""
    context = StepContext(model_client=inference.UpperCaseClient, sender=lambda: inference.DomainAllowListSender(ALLOWED_DOMAINS))
    return run_steps(_rows(spark, base), ACCOUNT_DIGEST, context=context)


ACCOUNT_DIGEST_SQL = f"""
WITH a AS (SELECT account_id, count(*) AS n, max(email) AS email FROM dataset_rows GROUP BY account_id ORDER BY n DESC, account_id LIMIT 100),
r AS (SELECT *, coalesce({_RECIPIENTS}, []) AS recipients FROM a)
SELECT account_id, n, email, 'ACCOUNT ' || account_id || ' HAS ' || n || ' ROWS' AS ai_result, '' AS ai_error,
  CASE WHEN len(recipients) = 0 THEN '[error: recipient is required]'
  WHEN list_bool_and(list_transform(recipients, lambda x: lower(x) LIKE '%@example.com' OR lower(x) LIKE '%@example.org')) THEN 'sent'
  ELSE '[error: rejected]' END AS notification_status
FROM r
"""


def ai_batch_enrich(spark: SparkSession, base: str) -> DataFrame:
    """A prompt per row sent in batches of 10 through the offline client; reply and error columns added."""
    df = _rows(spark, base).select("row_id", "name", "city", "notes")
    return inference.model_calls(
        df, "Summarise the note of {{name}} from {{city}}: {{notes}}", inference.EchoClient,
        batch_size=10, max_retries=3, requests_per_minute=None,
    )


def _catalog(spark: SparkSession, base: str, names: list[str]) -> dict[str, tuple[str, str, int]]:
    """name -> (code, output dtype, input count) for catalog functions (metadata rows)."""
    rows = load(spark, base, "udfs").where(F.col("name").isin(*names)).select("name", "code", "output_dtype", "signature").collect()
    return {r["name"]: (r["code"], r["output_dtype"], len(udfs.signature_inputs(r["signature"]))) for r in rows}


def udf_declared(spark: SparkSession, base: str) -> DataFrame:
    """Apply the catalog functions domain_of, word_count and clip_age with their declared output types."""
    cat = _catalog(spark, base, ["domain_of", "word_count", "clip_age"])
    fns = {name: udfs.declared_udf(code, dtype, n) for name, (code, dtype, n) in cat.items()}
    df = _rows(spark, base)
    return df.select(
        "row_id",
        fns["domain_of"](F.col("email")).alias("email_domain"),
        fns["word_count"](F.col("notes")).alias("note_words"),
        fns["clip_age"](F.col("age")).alias("age_clipped"),
    )


UDF_DECLARED_SQL = """
SELECT row_id,
  CASE WHEN email IS NULL OR email = '' OR NOT contains(email, '@') THEN NULL
       ELSE lower(trim(string_split(email, '@')[-1], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) END AS email_domain,
  CAST(len(list_filter(regexp_split_to_array(coalesce(notes, ''), '\\s+'), lambda x: x <> '')) AS BIGINT) AS note_words,
  CASE WHEN age IS NULL OR age < 0 OR age > 120 THEN NULL ELSE age END AS age_clipped
FROM dataset_rows
"""


def udf_seeded(spark: SparkSession, base: str) -> DataFrame:
    """Safe ratio, first non-null and min-max scaling over the whole column (bounds from one aggregate)."""
    df = _rows(spark, base)
    bounds = df.agg(F.min("price").alias("_lo"), F.max("price").alias("_hi"))
    j = df.crossJoin(F.broadcast(bounds))  # one-row bounds
    return j.select(
        "row_id",
        udfs.safe_ratio(F.col("value"), F.col("price")).alias("ratio"),
        udfs.first_present(F.col("name"), F.col("city")).alias("first_present"),
        udfs.min_max_scale(F.col("price"), F.col("_lo"), F.col("_hi")).alias("scaled"),
    )


UDF_SEEDED_SQL = """
WITH b AS (SELECT min(price) AS lo, max(price) AS hi FROM dataset_rows)
SELECT row_id, CASE WHEN price IS NULL OR price = 0 OR value IS NULL THEN NULL ELSE value / price END AS ratio,
  coalesce(name, city) AS first_present,
  CASE WHEN price IS NULL OR b.hi IS NULL OR b.hi = 0 OR b.hi = b.lo THEN NULL ELSE (price - b.lo) / (b.hi - b.lo) END AS scaled
FROM dataset_rows, b
"""
