"""Check SQL shared by the jobs' checks: common table expressions in DuckDB SQL.

Each job module states, next to its job, the SQL that computes the same result
over the source tables registered as views under their names; the tests run
both and compare. These fragments are the shared beginnings of those queries.
"""

# ISO local date-time text to timestamp (fraction cut to microseconds), else NULL.
ROLL_DT_SQL = (
    "CASE WHEN regexp_full_match(RollDateTime, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?') "
    "THEN try_cast(substr(RollDateTime, 1, 26) AS TIMESTAMP) END"
)

# Latest version per event identity of the landed rolls, and the valid ones among them.
LATEST_LANDING_CTE = """
latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY RollDateTime, GameID, SystemID
      ORDER BY EventProcessedUtcTime DESC NULLS LAST, EventEnqueuedUtcTime DESC NULLS LAST,
               Roll DESC NULLS LAST, Class DESC NULLS LAST, Dice DESC NULLS LAST,
               Location DESC NULLS LAST, Name DESC NULLS LAST, PartitionId DESC NULLS LAST,
               Race DESC NULLS LAST, source_file DESC NULLS LAST,
               file_modification_time DESC NULLS LAST) AS _rn
    FROM roll_landing) WHERE _rn = 1
),
valid AS (SELECT * FROM latest WHERE Roll >= 1)
"""

# Distinct messages whose payload is a JSON object, with typed fields.
MESSAGE_ROLLS_CTE = """
msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key", "timestamp",
         decode(value) AS v
  FROM roll_messages
),
objs AS (SELECT * FROM msgs WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
rolls AS (
  SELECT topic, "partition", "offset", "key", "timestamp",
    CASE WHEN json_type(v, '$.Roll') IN ('BIGINT', 'UBIGINT') THEN try_cast(v ->> '$.Roll' AS BIGINT) END AS Roll,
    CASE WHEN json_type(v, '$.Dice') IN ('BIGINT', 'UBIGINT') THEN try_cast(v ->> '$.Dice' AS BIGINT) END AS Dice,
    CASE WHEN json_type(v, '$.SystemID') IN ('BIGINT', 'UBIGINT') THEN try_cast(v ->> '$.SystemID' AS BIGINT) END AS SystemID,
    CASE WHEN json_type(v, '$.GameID') IN ('BIGINT', 'UBIGINT') THEN try_cast(v ->> '$.GameID' AS BIGINT) END AS GameID,
    CASE WHEN json_type(v, '$.count') IN ('BIGINT', 'UBIGINT') THEN try_cast(v ->> '$.count' AS BIGINT) END AS "count",
    CASE WHEN json_type(v, '$.Class') = 'VARCHAR' THEN v ->> '$.Class' END AS Class,
    CASE WHEN json_type(v, '$.Race') = 'VARCHAR' THEN v ->> '$.Race' END AS Race,
    CASE WHEN json_type(v, '$.Name') = 'VARCHAR' THEN v ->> '$.Name' END AS Name,
    CASE WHEN json_type(v, '$.Location') = 'VARCHAR' THEN v ->> '$.Location' END AS Location,
    CASE WHEN json_type(v, '$.RollDateTime') = 'VARCHAR' THEN v ->> '$.RollDateTime' END AS RollDateTime
  FROM objs
)
"""


def with_ctes(*ctes: str, body: str) -> str:
    """``WITH`` the given fragments, then ``body``."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body.strip()
