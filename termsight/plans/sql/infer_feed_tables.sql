-- Each header name of a feed with the narrowest type that holds all of its values.
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS n_rows FROM feed_lines WHERE loaded
), cells AS (
    SELECT feed, n_rows, file_path, column_name,
           nullif(nullif(fields[list_position(names, column_name)], ''), 'NA') AS v,
           try_cast(replace(v, ',', '') AS double) AS number
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM lines)
    WHERE column_name <> ''
), types AS (
    SELECT feed, column_name, CASE
        WHEN bool_and(v IS NULL OR translate(v, 'truefals', 'TRUEFALS') IN ('T', 'F', 'TRUE', 'FALSE')) THEN 'boolean'
        WHEN bool_and(v IS NULL OR regexp_full_match(v, '-?\d+') AND try_cast(v AS bigint) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(v IS NULL OR isfinite(number) IS TRUE
                      AND regexp_full_match(v, '-?((\d{1,3}(,\d{3})+|\d+)(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string' END AS column_type
    FROM cells
    GROUP BY feed, column_name
)
SELECT feed, column_name, column_type, count(DISTINCT file_path) AS n_files, n_rows, n_rows - count(v) AS n_null,
       CASE column_type WHEN 'boolean' THEN count(DISTINCT upper(v[1]))
                        WHEN 'bigint' THEN count(DISTINCT try_cast(v AS bigint))
                        WHEN 'double' THEN count(DISTINCT number)
                        ELSE count(DISTINCT v) END AS n_distinct,
       if(column_type IN ('bigint', 'double'), max(number), NULL) AS max_value
FROM cells JOIN types USING (feed, column_name)
GROUP BY feed, column_name, column_type, n_rows
