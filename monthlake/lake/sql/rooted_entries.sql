-- The listed entries under an export root, with their billing month if they lie in one.
WITH rooted AS (
    SELECT *, regexp_extract(path, '(?s)^(.*?/source=system_tables/)(.*)$', ['root', 'rest']) AS p
    FROM lake_listing
    WHERE contains(path, '/source=system_tables/')
), matched AS (
    SELECT *, regexp_extract(
        p.rest, '(?s)^table=billing_usage/year=(\d{4})/month=(\d\d?)/(.*)$', ['y', 'm', 'name']
    ) AS f
    FROM rooted
)
SELECT size_bytes, modified_time, content, p.root, p.rest, f.name,
       CASE WHEN try_cast(f.y AS INT) >= 1000
            THEN try_cast(f.y || '-' || f.m || '-01' AS DATE) END AS month
FROM matched
