-- Flat records with their three time texts as instants, null where invalid.
SELECT * EXCLUDE (instants)
    REPLACE (instants[1] AS timestamp, instants[2] AS sunrise, instants[3] AS sunset)
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(text,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(text AS TIMESTAMPTZ) END
        FOR text IN [timestamp, sunrise, sunset]
    ] AS instants
    FROM fetched_records
)
