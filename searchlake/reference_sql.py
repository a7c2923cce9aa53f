"""Reference SQL for the jobs in ``searchlake.jobs``, written for DuckDB.

Each constant states, independently of the Spark code, what one job returns
over the input tables registered as views under their own names
(``search_logs``, ``geography``, ``raw_log_lines``, ``json_log_lines``).
The test suite runs both and compares the results as multisets. The
hierarchy is walked top-down from the roots with a recursive CTE, which
never reaches cycles; broken chains are walked bottom-up with a visited list.
"""

from __future__ import annotations

from searchlake.schemas import AMENITY_COLUMNS, CLEAN_COLUMNS, SEARCH_COLUMNS

F21 = ", ".join(SEARCH_COLUMNS)
F19 = ", ".join(CLEAN_COLUMNS)
F18 = ", ".join(c for c in CLEAN_COLUMNS if c != "areaIDs")
ALL_NULL = " AND ".join(f"{c} IS NULL" for c in SEARCH_COLUMNS)

FILLED_PRICES = """
    coalesce(priceLow, CASE listingType WHEN 'sale' THEN 998 WHEN 'rent' THEN 9 END)::BIGINT AS priceLow,
    coalesce(priceHigh, CASE listingType WHEN 'sale' THEN 99999999 WHEN 'rent' THEN 999999 END)::BIGINT
        AS priceHigh"""
FILLED_AREAS = """
    coalesce(livingAreaLow, 3)::BIGINT AS livingAreaLow,
    coalesce(livingAreaHigh, 99999999)::BIGINT AS livingAreaHigh"""
FILLED_SELECT = (
    f"date, {FILLED_PRICES}, areaIDs, category, listingType, {FILLED_AREAS}, "
    "newDevelopment, garage, balcony, secureDoor, alarm, fireplace, elevator, garden, "
    "roomsLow, roomsHigh, petsAllowed"
)



def clean_ctes(source: str = "search_logs") -> str:
    """CTEs ``clean_distinct``, ``clean_rows`` and ``clean`` over the 21 fields of ``source``."""
    return f"""
clean_distinct AS (SELECT DISTINCT {F21} FROM {source}),
clean_rows AS (
  SELECT {F19} FROM clean_distinct
  WHERE NOT ({ALL_NULL}) AND brokerID IS NULL AND coalesce(len(brokerIDs), 0) = 0
),
clean AS (SELECT {FILLED_SELECT} FROM clean_rows)"""


CLEAN_CTES = clean_ctes()

PARSED_PARENT = (
    r"CASE WHEN regexp_full_match(trim(parentId), '[0-9]+(\.0*)?') "
    r"THEN TRY_CAST(regexp_extract(trim(parentId), '^([0-9]+)', 1) AS BIGINT) END"
)

GEO_CTES = f"""
geo AS (SELECT geographyId, name, areaType, {PARSED_PARENT} AS pid FROM geography),
walk(geographyId, rootId, depth, country, path) AS (
  SELECT geographyId, geographyId, 0, name, [geographyId] FROM geo WHERE pid = 0
  UNION ALL
  SELECT g.geographyId, w.rootId, w.depth + 1, w.country, list_append(w.path, g.geographyId)
  FROM geo g JOIN walk w ON g.pid = w.geographyId WHERE g.pid <> 0
),
area_country AS (
  SELECT g.geographyId, g.pid AS parentId, w.country, w.rootId, w.depth, w.path
  FROM geo g LEFT JOIN walk w ON g.geographyId = w.geographyId
)"""

ENRICH_CTES = f"""
exploded AS (SELECT {F18}, unnest(areaIDs) AS areaID FROM clean),
enriched AS (
  SELECT e.*, ac.country FROM exploded e LEFT JOIN area_country ac ON ac.geographyId = e.areaID
)"""
ENRICHED_CTES = f"{CLEAN_CTES},{GEO_CTES},{ENRICH_CTES}"


def _with(ctes: str, body: str) -> str:
    return f"WITH RECURSIVE {ctes}\n{body}"


SELECT_FIELDS = f"SELECT {F21} FROM search_logs"
DROP_FIELDS = f"SELECT searchId, loggedAt, userId, sessionId, device, {F19} FROM search_logs"
DROP_ALL_NULL_ROWS = f"SELECT {F21} FROM search_logs WHERE NOT ({ALL_NULL})"
DROP_BROKER_SEARCHES = f"SELECT {F21} FROM search_logs WHERE brokerID IS NULL"
DROP_BROKER_GROUP_SEARCHES = f"SELECT {F21} FROM search_logs WHERE coalesce(len(brokerIDs), 0) = 0"
DISTINCT_ROWS = f"SELECT DISTINCT {F21} FROM search_logs"
ARRAY_LENGTH = """
SELECT searchId, coalesce(len(areaIDs), -1)::INT AS areaCount, coalesce(len(brokerIDs), -1)::INT AS brokerCount
FROM search_logs"""
FILL_CONSTANT = f"SELECT searchId, {FILLED_AREAS} FROM search_logs"
FILL_BY_CATEGORY = f"SELECT searchId, listingType, {FILLED_PRICES} FROM search_logs"
FILL_SEARCH_RANGES = f"SELECT {FILLED_SELECT}, brokerID, brokerIDs FROM search_logs"
CLEAN_SEARCHES = _with(CLEAN_CTES, "SELECT * FROM clean_rows")
CLEAN_SEARCH_DATA = _with(CLEAN_CTES, "SELECT * FROM clean")

CAST_NUMERIC_KEYS = f"""
SELECT geographyId, {PARSED_PARENT} AS parentId, parentId IS NULL OR ({PARSED_PARENT}) IS NOT NULL AS valid
FROM geography"""
SEARCHES_BEFORE_ANSWERS = _with(GEO_CTES, """
SELECT DISTINCT a.answerId, a.answeredAt, s.searchId, s.searchedAt
FROM survey_answers a
JOIN (SELECT searchId, searchedAt, userId, unnest(areaIDs) AS areaID FROM session_searches) s
  ON s.userId = a.userId AND s.searchedAt BETWEEN a.answeredAt - INTERVAL 7 DAY AND a.answeredAt
LEFT JOIN area_country c ON c.geographyId = s.areaID
WHERE a.geographyId = s.areaID OR list_contains(c.path, a.geographyId)""")
AREA_COUNTRIES = _with(GEO_CTES, "SELECT geographyId, parentId, country FROM area_country")
RESOLVE_ROOTS = _with(GEO_CTES, "SELECT geographyId, rootId, country, depth::INT AS depth FROM area_country")
UNRESOLVED_AREAS = _with(
    GEO_CTES
    + """,
up(start, cur, pid, seen, reason) AS (
  SELECT g.geographyId, g.geographyId, g.pid, [g.geographyId],
         CASE WHEN g.pid IS NULL THEN 'bad_parent' END
  FROM geo g JOIN area_country ac ON ac.geographyId = g.geographyId WHERE ac.country IS NULL
  UNION ALL
  SELECT u.start, p.geographyId, p.pid, list_append(u.seen, p.geographyId),
         CASE WHEN p.geographyId IS NULL THEN 'missing_parent'
              WHEN list_contains(u.seen, p.geographyId) THEN 'cycle'
              WHEN p.pid IS NULL THEN 'bad_parent' END
  FROM up u LEFT JOIN geo p ON p.geographyId = u.pid
  WHERE u.reason IS NULL
)""",
    "SELECT start AS geographyId, reason FROM up WHERE reason IS NOT NULL",
)
AREA_PATHS = _with(
    GEO_CTES, "SELECT geographyId, depth::INT AS depth, path FROM area_country WHERE country IS NOT NULL"
)
GEOGRAPHY_DEPTH_PROFILE = _with(
    GEO_CTES,
    """SELECT rootId, depth::INT AS depth, country, count(*) AS nodes
FROM area_country WHERE rootId IS NOT NULL GROUP BY rootId, depth, country""",
)

EXPLODE_AREA_IDS = """
SELECT searchId, unnest(generate_series(1, len(areaIDs)))::INT AS position, unnest(areaIDs) AS areaID
FROM search_logs"""
LEFT_LOOKUP_JOIN = _with(
    GEO_CTES,
    """SELECT e.searchId, e.areaID, ac.country
FROM (SELECT searchId, unnest(areaIDs) AS areaID FROM search_logs) e
LEFT JOIN area_country ac ON ac.geographyId = e.areaID""",
)
ENRICH_SEARCHES = _with(ENRICHED_CTES, "SELECT * FROM enriched")
ENRICH_WITH_AREA_LEVELS = _with(
    ENRICHED_CTES
    + """,
anc AS (
  SELECT w.geographyId, unnest(w.path) AS ancestor, unnest(generate_series(1, len(w.path))) AS i FROM walk w
),
levels AS (
  SELECT a.geographyId,
         arg_max(g.name, a.i) FILTER (WHERE g.areaType = 'region') AS region,
         arg_max(g.name, a.i) FILTER (WHERE g.areaType = 'prefecture') AS prefecture,
         arg_max(g.name, a.i) FILTER (WHERE g.areaType = 'municipality') AS municipality
  FROM anc a JOIN geo g ON g.geographyId = a.ancestor GROUP BY a.geographyId
)""",
    "SELECT e.*, l.region, l.prefecture, l.municipality FROM enriched e LEFT JOIN levels l ON l.geographyId = e.areaID",
)

AREA_SEARCHES_BY_COUNTRY = _with(ENRICHED_CTES, "SELECT country, count(*) AS searches FROM enriched GROUP BY country")
SEARCHES_BY_COUNTRY_LISTING_TYPE = _with(
    f"{CLEAN_CTES},{GEO_CTES}",
    """SELECT ac.country, c.listingType, count(*) AS areaMentions, count(DISTINCT c.rid) AS searches
FROM (SELECT listingType, unnest(areaIDs) AS areaID, rid
      FROM (SELECT *, row_number() OVER () AS rid FROM clean)) c
LEFT JOIN area_country ac ON ac.geographyId = c.areaID
GROUP BY ac.country, c.listingType""",
)
PRICE_BOUNDS_BY_COUNTRY = _with(
    ENRICHED_CTES,
    """SELECT country, listingType, count(*) AS rows, avg(priceLow) AS avgPriceLow, avg(priceHigh) AS avgPriceHigh,
       min(priceLow) AS minPriceLow, max(priceHigh) AS maxPriceHigh
FROM enriched WHERE country IS NOT NULL AND listingType IN ('sale', 'rent')
GROUP BY country, listingType""",
)
TOP_AREAS_PER_COUNTRY = _with(
    ENRICHED_CTES,
    """SELECT t.country, t.rank::INT AS rank, t.areaID, g.name, t.mentions
FROM (
  SELECT country, areaID, count(*) AS mentions,
         row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, areaID) AS rank
  FROM enriched WHERE country IS NOT NULL AND areaID IS NOT NULL GROUP BY country, areaID
) t LEFT JOIN geography g ON g.geographyId = t.areaID
WHERE t.rank <= 10""",
)
AMENITY_DEMAND_BY_COUNTRY = _with(
    ENRICHED_CTES,
    "\nUNION ALL\n".join(
        f"SELECT country, '{c}' AS amenity, count({c}) AS setRows, count(*) FILTER (WHERE {c}) AS trueRows "
        "FROM enriched GROUP BY country"
        for c in AMENITY_COLUMNS
    ),
)
DAILY_SEARCHES_BY_COUNTRY = _with(
    ENRICHED_CTES,
    """SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
       country, count(*) AS searches
FROM enriched GROUP BY ALL""",
)
AREA_TYPE_DEMAND = _with(
    ENRICHED_CTES,
    """SELECT e.country, g.areaType, count(*) AS searches
FROM enriched e LEFT JOIN geography g ON g.geographyId = e.areaID GROUP BY e.country, g.areaType""",
)
UNKNOWN_SEARCH_AREAS = _with(
    ENRICHED_CTES,
    """SELECT areaID, count(*) AS mentions, areaID IN (SELECT geographyId FROM geography) AS inGeography
FROM enriched WHERE areaID IS NOT NULL AND country IS NULL GROUP BY areaID""",
)
BROKER_SEARCH_ACTIVITY = f"""
WITH rows_ AS (SELECT DISTINCT {F21} FROM search_logs),
kept AS (SELECT * FROM rows_ WHERE NOT ({ALL_NULL})),
own AS (SELECT brokerID, count(*) AS n FROM kept WHERE brokerID IS NOT NULL GROUP BY brokerID),
grp AS (
  SELECT b AS brokerID, count(*) AS n
  FROM (SELECT unnest(list_distinct(brokerIDs)) AS b FROM kept) WHERE b IS NOT NULL GROUP BY b
)
SELECT coalesce(own.brokerID, grp.brokerID) AS brokerID,
       coalesce(own.n, 0) AS ownSearches, coalesce(grp.n, 0) AS groupSearches
FROM own FULL OUTER JOIN grp ON own.brokerID = grp.brokerID"""
CATEGORY_MIX_BY_COUNTRY = _with(
    ENRICHED_CTES, "SELECT country, category, count(*) AS searches FROM enriched GROUP BY country, category"
)
ROOMS_DEMAND_BY_COUNTRY = _with(
    ENRICHED_CTES, "SELECT country, roomsLow, count(*) AS searches FROM enriched GROUP BY country, roomsLow"
)
DEVICE_MIX_BY_COUNTRY = _with(
    GEO_CTES,
    """SELECT country, device, count(*) AS searches FROM (
  SELECT DISTINCT s.searchId, s.device, ac.country
  FROM (SELECT searchId, device, unnest(areaIDs) AS areaID FROM search_logs
        WHERE brokerID IS NULL AND coalesce(len(brokerIDs), 0) = 0) s
  JOIN area_country ac ON ac.geographyId = s.areaID
  WHERE ac.country IS NOT NULL
) GROUP BY country, device""",
)
PRICE_DEMAND_CURVE = _with(
    ENRICHED_CTES
    + """,
priced AS (
  SELECT country, listingType, priceLow, priceHigh FROM enriched
  WHERE country IS NOT NULL AND listingType IN ('sale', 'rent') AND priceLow <= priceHigh
),
points AS (
  SELECT country, listingType, priceLow AS p FROM priced UNION SELECT country, listingType, priceHigh + 1 FROM priced
),
bounds AS (SELECT country, listingType, priceLow, priceHigh, count(*) AS n FROM priced GROUP BY ALL),
matching AS (
  SELECT p.country, p.listingType, p.p AS priceFrom,
         coalesce(sum(n) FILTER (p.p BETWEEN priceLow AND priceHigh), 0)::BIGINT AS searches,
         coalesce(sum(n) FILTER (p.p - 1 BETWEEN priceLow AND priceHigh), 0)::BIGINT AS below
  FROM points p JOIN bounds b USING (country, listingType) GROUP BY ALL
)""",
    "SELECT country, listingType, priceFrom, searches FROM matching WHERE searches <> below",
)
REPEAT_SEARCH_SESSIONS = f"""
WITH RECURSIVE {GEO_CTES},
once AS (SELECT DISTINCT ON (searchId) * FROM session_searches),
following AS (
  SELECT *, lead(searchId) OVER s AS nextId, lead(listingType) OVER s AS nextType, lead(priceLow) OVER s AS nextLow,
         lead(priceHigh) OVER s AS nextHigh, lead(areaIDs) OVER s AS nextAreas
  FROM once WINDOW s AS (PARTITION BY sessionId ORDER BY searchedAt, searchId)
),
mentions AS (SELECT searchId, unnest(CASE WHEN len(areaIDs) > 0 THEN areaIDs ELSE [NULL] END) AS areaID FROM following),
countries AS (
  SELECT DISTINCT searchId, country FROM mentions LEFT JOIN area_country ON geographyId = areaID
),
changes AS (
  SELECT searchId, listingType,
         CASE WHEN listingType = nextType THEN nextLow - priceLow END AS low,
         CASE WHEN listingType = nextType THEN nextHigh - priceHigh END AS high,
         len(list_filter(coalesce(nextAreas, []), lambda a: a IS NOT NULL AND NOT coalesce(list_contains(areaIDs, a), false))) > 0 AS added,
         len(list_filter(coalesce(areaIDs, []), lambda a: a IS NOT NULL AND NOT coalesce(list_contains(nextAreas, a), false))) > 0 AS dropped
  FROM following WHERE nextId IS NOT NULL
)
SELECT country, listingType, count(*), count(*) FILTER (low > 0), count(*) FILTER (low < 0), count(*) FILTER (high > 0),
       count(*) FILTER (high < 0), avg(low), avg(high), count(*) FILTER (added), count(*) FILTER (dropped)
FROM changes JOIN countries USING (searchId) GROUP BY country, listingType
"""
RELATED_AREAS = _with(
    CLEAN_CTES
    + """,
numbered AS (SELECT row_number() OVER () AS n, areaIDs FROM clean),
named AS MATERIALIZED (SELECT DISTINCT n, areaID FROM (SELECT n, unnest(areaIDs) AS areaID FROM numbered) WHERE areaID IS NOT NULL),
totals AS (SELECT areaID, count(*) AS total FROM named GROUP BY areaID),
together AS (
  SELECT a.areaID, b.areaID AS relatedID, count(*) AS searches
  FROM named a JOIN named b ON a.n = b.n AND a.areaID <> b.areaID GROUP BY ALL
),
ranked AS (
  SELECT t.areaID, relatedID, searches, searches / (x.total + y.total - searches) AS overlap,
         row_number() OVER (PARTITION BY t.areaID ORDER BY searches / (x.total + y.total - searches) DESC, relatedID) AS rank
  FROM together t JOIN totals x ON x.areaID = t.areaID JOIN totals y ON y.areaID = relatedID
)""",
    "SELECT areaID, rank::INTEGER, relatedID, searches, overlap FROM ranked WHERE rank <= 10",
)
INVERTED_PRICE_RANGES = _with(
    CLEAN_CTES, "SELECT listingType, count(*) AS rows FROM clean WHERE priceLow > priceHigh GROUP BY listingType"
)
DUPLICATE_SEARCH_REPORT = f"""
WITH t AS (
  SELECT count(*) AS rowsIn, count(DISTINCT searchId) AS records,
         (SELECT count(*) FROM (SELECT DISTINCT {F21} FROM search_logs)) AS distinctSearches
  FROM search_logs
)
SELECT rowsIn, records, rowsIn - records AS replays, distinctSearches, records - distinctSearches AS nearCopies
FROM t"""
TOP_USERS = """
SELECT rank::INT AS rank, userId, searches FROM (
  SELECT userId, count(DISTINCT searchId) AS searches,
         row_number() OVER (ORDER BY count(DISTINCT searchId) DESC, userId) AS rank
  FROM search_logs WHERE userId IS NOT NULL GROUP BY userId
) WHERE rank <= 100"""
LATE_ARRIVALS_BY_DAY = """
SELECT CAST(loggedAt AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE loggedAt > ran + INTERVAL 1 HOUR) AS lateRecords
FROM (
  SELECT DISTINCT searchId, loggedAt,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS ran
  FROM search_logs
) GROUP BY day"""
FREQUENT_SEARCH_AREAS = _with(
    ENRICHED_CTES,
    """SELECT areaID, count(*) AS mentions FROM enriched WHERE areaID IS NOT NULL GROUP BY areaID
HAVING count(*) >= 0.01 * (SELECT count(*) FROM enriched)""",
)
AREA_ROLLUP_COUNTS = _with(
    ENRICHED_CTES
    + """,
self AS (SELECT areaID, count(*) AS n FROM enriched WHERE areaID IS NOT NULL GROUP BY areaID),
sub AS (
  SELECT a AS geographyId, sum(n) AS n
  FROM (SELECT unnest(w.path) AS a, s.n FROM walk w JOIN self s ON s.areaID = w.geographyId) GROUP BY a
)""",
    """SELECT w.geographyId, coalesce(self.n, 0) AS selfMentions, coalesce(sub.n, 0)::BIGINT AS subtreeMentions
FROM walk w LEFT JOIN self ON self.areaID = w.geographyId LEFT JOIN sub ON sub.geographyId = w.geographyId""",
)
LOAD_QUALITY_REPORT = _with(
    ENRICHED_CTES,
    f"""SELECT 'input' AS stage, count(*) AS rows FROM search_logs
UNION ALL SELECT 'distinct', count(*) FROM clean_distinct
UNION ALL SELECT 'not_all_null', count(*) FROM clean_distinct WHERE NOT ({ALL_NULL})
UNION ALL SELECT 'no_broker', count(*) FROM clean_distinct WHERE NOT ({ALL_NULL}) AND brokerID IS NULL
UNION ALL SELECT 'no_broker_group', count(*) FROM clean
UNION ALL SELECT 'enriched', count(*) FROM enriched
UNION ALL SELECT 'enriched_no_country', count(*) FROM enriched WHERE country IS NULL""",
)

# JSON log lines: DuckDB's JSON reader is strict about trailing text and Python words.
_INT_TYPES = "('BIGINT', 'UBIGINT', 'NULL')"
JSON_CHECK_CTES = """
raw_lines AS (
  SELECT file, lineNo, value, regexp_full_match(value, '\\s*') AS blank,
         CASE WHEN coalesce(json_valid(value), false) THEN value ELSE 'null' END AS jv
  FROM json_log_lines
),
lines AS (
  SELECT file, lineNo, blank, json_type(jv) = 'OBJECT' AS is_object,
         value AS original, CASE WHEN json_type(jv) = 'OBJECT' THEN jv ELSE '{}' END AS value
  FROM raw_lines
)"""


def _json_field_error(name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    t = f"json_type(value, {path})"
    if kind == "bigint":
        return f"({t} IS NOT NULL AND {t} NOT IN {_INT_TYPES})"
    if kind == "boolean":
        return f"({t} IS NOT NULL AND {t} NOT IN ('BOOLEAN', 'NULL'))"
    if kind == "array":
        elems = f"json_extract(value, '$.\"{name}\"[*]')"
        return (
            f"({t} IS NOT NULL AND ({t} NOT IN ('ARRAY', 'NULL') OR "
            f"len(list_filter({elems}, lambda x: json_type(x) NOT IN {_INT_TYPES})) > 0))"
        )
    return "false"


_JSON_KINDS = {
    "date": "string", "priceLow": "bigint", "priceHigh": "bigint", "areaIDs": "array", "category": "string",
    "listingType": "string", "livingAreaLow": "bigint", "livingAreaHigh": "bigint",
    "newDevelopment": "boolean", "garage": "boolean", "balcony": "boolean", "secureDoor": "boolean",
    "alarm": "boolean", "fireplace": "boolean", "elevator": "boolean", "garden": "boolean",
    "roomsLow": "bigint", "roomsHigh": "bigint", "petsAllowed": "boolean", "brokerID": "bigint",
    "brokerIDs": "array",
}
_FIELD_ERRORS = ",\n  ".join(
    f"CASE WHEN {_json_field_error(n, k)} THEN '{n}' END" for n, k in _JSON_KINDS.items()
)
JSON_ERRORS_CTE = f"""{JSON_CHECK_CTES},
checked AS (
  SELECT file, lineNo, original, value, blank, is_object,
         CASE WHEN blank THEN []
              WHEN NOT is_object THEN ['<line>']
              ELSE list_filter([
  {_FIELD_ERRORS}
              ], lambda x: x IS NOT NULL) END AS errors
  FROM lines
)"""


def _typed(name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    if kind == "string":
        return f"json_extract_string(value, {path}) AS {name}"
    if kind == "array":
        return f"json_extract(value, {path})::BIGINT[] AS {name}"
    return f"json_extract(value, {path})::{kind.upper()} AS {name}"


PARSE_JSON_LOGS = f"""WITH {JSON_ERRORS_CTE}
SELECT file, lineNo, {", ".join(_typed(n, k) for n, k in _JSON_KINDS.items())}
FROM checked WHERE NOT blank AND len(errors) = 0"""
QUARANTINE_BAD_JSON_LINES = f"""WITH {JSON_ERRORS_CTE}
SELECT file, lineNo, original AS value FROM checked WHERE NOT blank AND len(errors) > 0"""
JSON_FIELD_TYPE_ERRORS = f"""WITH {JSON_ERRORS_CTE}
SELECT file, field, count(*) AS errors FROM (SELECT file, unnest(errors) AS field FROM checked)
GROUP BY file, field"""
UNION_LOG_SCHEMAS = f"""WITH {JSON_ERRORS_CTE}
SELECT file, lineNo, {_typed("petsAllowed", "boolean")}, {_typed("elevator", "boolean")},
       {_typed("brokerIDs", "array")}, {_typed("sortBy", "string")}, {_typed("page", "bigint")}
FROM checked
WHERE NOT blank AND len(errors) = 0
  AND NOT {_json_field_error("page", "bigint")}"""

LOAD_SEARCH_LAKE = f"""WITH RECURSIVE {JSON_ERRORS_CTE},
accepted AS (
  SELECT {", ".join(_typed(n, k) for n, k in _JSON_KINDS.items())}
  FROM checked WHERE NOT blank AND len(errors) = 0
),{clean_ctes("accepted")},{GEO_CTES},{ENRICH_CTES}
SELECT 'clean' AS dataset, NULL AS country, count(*) AS rows FROM clean
UNION ALL SELECT 'enriched', country, count(*) FROM enriched GROUP BY country
UNION ALL SELECT 'rejected', NULL, count(*) FROM checked WHERE NOT blank AND len(errors) > 0"""
RESUME_AFTER_STOP = LOAD_SEARCH_LAKE
_ACCEPTED_CTES = f"""WITH RECURSIVE {JSON_ERRORS_CTE},
accepted AS (
  SELECT {", ".join(_typed(n, k) for n, k in _JSON_KINDS.items())}
  FROM checked WHERE NOT blank AND len(errors) = 0
),{clean_ctes("accepted")}"""
STREAM_JSON_LOG_INGEST = f"{_ACCEPTED_CTES}\nSELECT * FROM clean"
STREAM_COUNTRY_COUNTS = f"""{_ACCEPTED_CTES},{GEO_CTES},{ENRICH_CTES}
SELECT country, count(*) AS searches FROM enriched GROUP BY country"""
STREAM_DEDUP_REPLAYS = "SELECT DISTINCT searchId, loggedAt, userId FROM search_logs"
HOURLY_SEARCH_COUNTS_STREAM = """
SELECT date_trunc('hour', ran) AS hourStart, count(DISTINCT searchId) AS searches
FROM (
  SELECT searchId, loggedAt,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS ran
  FROM search_logs
) WHERE ran IS NOT NULL AND loggedAt <= ran + INTERVAL 4 DAY
GROUP BY 1"""
MERGE_NEW_SEARCHES = CLEAN_SEARCH_DATA
READ_GEOGRAPHY_TABLE = "SELECT geographyId, parentId, name, areaType FROM geography"
BROKER_AREA_FOCUS = _with(
    GEO_CTES,
    f"""SELECT ac.country, count(DISTINCT b.rid) AS brokerRows, count(*) AS areaMentions
FROM (
  SELECT rid, unnest(areaIDs) AS areaID FROM (
    SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT {F21} FROM search_logs)
    WHERE NOT ({ALL_NULL}) AND (brokerID IS NOT NULL OR coalesce(len(brokerIDs), 0) > 0)
  )
) b LEFT JOIN area_country ac ON ac.geographyId = b.areaID
GROUP BY ac.country""",
)
SESSION_SEARCH_DEPTH = """
SELECT device, count(*) AS sessions, sum(n)::BIGINT AS searches,
       count(*) FILTER (WHERE n >= 2) AS multiSearchSessions, max(n) AS maxSearches
FROM (SELECT device, sessionId, count(DISTINCT searchId) AS n FROM search_logs GROUP BY device, sessionId)
GROUP BY device"""
SEARCHES_BY_REGION = _with(
    ENRICHED_CTES
    + """,
anc AS (
  SELECT w.geographyId, unnest(w.path) AS ancestor, unnest(generate_series(1, len(w.path))) AS i FROM walk w
),
lv AS (
  SELECT a.geographyId,
         arg_max(g.geographyId, a.i) FILTER (WHERE g.areaType = 'region') AS regionId,
         arg_max(g.geographyId, a.i) FILTER (WHERE g.areaType = 'prefecture') AS prefectureId
  FROM anc a JOIN geo g ON g.geographyId = a.ancestor GROUP BY a.geographyId
),
rolled AS (
  SELECT e.country, 'region' AS level, lv.regionId AS areaId FROM enriched e JOIN lv ON lv.geographyId = e.areaID
  WHERE e.country IS NOT NULL AND lv.regionId IS NOT NULL
  UNION ALL
  SELECT e.country, 'prefecture', lv.prefectureId FROM enriched e JOIN lv ON lv.geographyId = e.areaID
  WHERE e.country IS NOT NULL AND lv.prefectureId IS NOT NULL
),
totals AS (SELECT country, count(*) AS total FROM enriched WHERE country IS NOT NULL GROUP BY country)""",
    """SELECT r.country, r.level, r.areaId, g.name, count(*) AS searches, count(*) / t.total AS share
FROM rolled r JOIN geo g ON g.geographyId = r.areaId JOIN totals t ON t.country = r.country
GROUP BY r.country, r.level, r.areaId, g.name, t.total""",
)
SCAN_TEXT_LINES = "SELECT file, lineNo, value FROM raw_log_lines"
GATHER_LOG_SHARDS = "SELECT file, lineNo, value FROM json_log_lines"
WRITE_CLEAN_PARQUET = CLEAN_SEARCH_DATA
WRITE_ENRICHED_BY_COUNTRY = ENRICH_SEARCHES
COMPACT_ENRICHED_PARTITIONS = ENRICH_SEARCHES
READ_COUNTRY_PARTITION = _with(
    ENRICHED_CTES,
    "SELECT * FROM enriched WHERE country = (SELECT min(name) FROM geo WHERE pid = 0)",
)

SEARCH_HISTORY_FEATURES = """
WITH searches AS (SELECT DISTINCT searchId, userId, searchedAt FROM session_searches),
rated AS (SELECT * FROM survey_answers WHERE rating BETWEEN 1 AND 5),
earlier AS (
  SELECT s.searchId, count(e.searchId) AS n, max(e.searchedAt) AS last
  FROM searches s LEFT JOIN searches e ON e.userId = s.userId AND e.searchedAt < s.searchedAt GROUP BY s.searchId
),
answered AS (
  SELECT s.searchId, count(r.answerId) AS n, arg_max(r, (r.answeredAt, r.answerId)) FILTER (r.answerId IS NOT NULL) AS last
  FROM searches s LEFT JOIN rated r ON r.userId = s.userId AND r.answeredAt < s.searchedAt GROUP BY s.searchId
)
SELECT searchId, e.n, e.last, a.n, a.last.rating, a.last.geographyId, a.last.answeredAt FROM earlier e JOIN answered a USING (searchId)
"""

RISING_AREAS = _with(ENRICHED_CTES, """,
daily AS (
  SELECT TRY_CAST(substr(date, 1, 10) AS DATE) AS searched, country, areaID, count(*) AS n FROM enriched
  WHERE country IS NOT NULL AND regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY ALL HAVING searched IS NOT NULL
),
days AS (SELECT DISTINCT searched AS day FROM daily WHERE searched >= (SELECT min(searched) + 13 FROM daily)),
weeks AS (
  SELECT day, country, areaID, coalesce(sum(n) FILTER (searched > day - 7), 0)::BIGINT AS searches,
    coalesce(sum(n) FILTER (searched <= day - 7), 0)::BIGINT AS before
  FROM days JOIN daily ON searched BETWEEN day - 13 AND day GROUP BY ALL
)
SELECT day, country, row_number() OVER (PARTITION BY day, country ORDER BY searches - before DESC, areaID) AS rank, areaID, searches, before
FROM weeks WHERE searches > before QUALIFY rank <= 10
""")

BY_QUERY: dict[str, str] = {
    "select_fields": SELECT_FIELDS,
    "drop_fields": DROP_FIELDS,
    "drop_all_null_rows": DROP_ALL_NULL_ROWS,
    "drop_broker_searches": DROP_BROKER_SEARCHES,
    "drop_broker_group_searches": DROP_BROKER_GROUP_SEARCHES,
    "distinct_rows": DISTINCT_ROWS,
    "array_length": ARRAY_LENGTH,
    "fill_constant": FILL_CONSTANT,
    "fill_by_category": FILL_BY_CATEGORY,
    "fill_search_ranges": FILL_SEARCH_RANGES,
    "clean_searches": CLEAN_SEARCHES,
    "clean_search_data": CLEAN_SEARCH_DATA,
    "cast_numeric_keys": CAST_NUMERIC_KEYS,
    "area_countries": AREA_COUNTRIES,
    "resolve_roots": RESOLVE_ROOTS,
    "unresolved_areas": UNRESOLVED_AREAS,
    "area_paths": AREA_PATHS,
    "geography_depth_profile": GEOGRAPHY_DEPTH_PROFILE,
    "explode_area_ids": EXPLODE_AREA_IDS,
    "left_lookup_join": LEFT_LOOKUP_JOIN,
    "enrich_searches": ENRICH_SEARCHES,
    "search_history_features": SEARCH_HISTORY_FEATURES,
    "rising_areas": RISING_AREAS,
    "enrich_with_area_levels": ENRICH_WITH_AREA_LEVELS,
    "area_searches_by_country": AREA_SEARCHES_BY_COUNTRY,
    "searches_by_country_listing_type": SEARCHES_BY_COUNTRY_LISTING_TYPE,
    "price_bounds_by_country": PRICE_BOUNDS_BY_COUNTRY,
    "top_areas_per_country": TOP_AREAS_PER_COUNTRY,
    "amenity_demand_by_country": AMENITY_DEMAND_BY_COUNTRY,
    "daily_searches_by_country": DAILY_SEARCHES_BY_COUNTRY,
    "area_type_demand": AREA_TYPE_DEMAND,
    "unknown_search_areas": UNKNOWN_SEARCH_AREAS,
    "broker_search_activity": BROKER_SEARCH_ACTIVITY,
    "category_mix_by_country": CATEGORY_MIX_BY_COUNTRY,
    "rooms_demand_by_country": ROOMS_DEMAND_BY_COUNTRY,
    "device_mix_by_country": DEVICE_MIX_BY_COUNTRY,
    "price_demand_curve": PRICE_DEMAND_CURVE,
    "repeat_search_sessions": REPEAT_SEARCH_SESSIONS,
    "related_areas": RELATED_AREAS,
    "inverted_price_ranges": INVERTED_PRICE_RANGES,
    "duplicate_search_report": DUPLICATE_SEARCH_REPORT,
    "top_users": TOP_USERS,
    "late_arrivals_by_day": LATE_ARRIVALS_BY_DAY,
    "frequent_search_areas": FREQUENT_SEARCH_AREAS,
    "area_rollup_counts": AREA_ROLLUP_COUNTS,
    "load_quality_report": LOAD_QUALITY_REPORT,
    "parse_json_logs": PARSE_JSON_LOGS,
    "quarantine_bad_json_lines": QUARANTINE_BAD_JSON_LINES,
    "json_field_type_errors": JSON_FIELD_TYPE_ERRORS,
    "union_log_schemas": UNION_LOG_SCHEMAS,
    "write_clean_parquet": WRITE_CLEAN_PARQUET,
    "write_enriched_by_country": WRITE_ENRICHED_BY_COUNTRY,
    "compact_enriched_partitions": COMPACT_ENRICHED_PARTITIONS,
    "read_country_partition": READ_COUNTRY_PARTITION,
    "broker_area_focus": BROKER_AREA_FOCUS,
    "session_search_depth": SESSION_SEARCH_DEPTH,
    "searches_by_region": SEARCHES_BY_REGION,
    "merge_new_searches": MERGE_NEW_SEARCHES,
}
