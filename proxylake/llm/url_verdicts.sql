-- Every page's host and path, the longest site rule that fits them, and else the blocked word in its host.
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), fitted AS (
    SELECT parsed.*, rule_host || rule_path AS rule, verdict,
           (SELECT '*^' || word || '^*'
            FROM unnest(['casino', 'poker', 'bets', 'pills', 'viagra', 'adult', 'porn', 'xxx', 'spam', 'ads']) AS t(word)
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
            ORDER BY length(word) DESC, word DESC LIMIT 1) AS keyword_rule
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(keyword_rule IS NULL, 'allow', 'block')) AS verdict,
       if(rule IS NULL, keyword_rule, NULL) AS keyword_rule
FROM fitted
