-- The newest usable verdict on each reviewed page and the number of its usable reviews.
WITH trimmed AS (SELECT review_id, quality, regexp_replace(regexp_replace(url, '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') AS url FROM url_reviews),
pages AS (SELECT review_id, quality, lower(regexp_extract(url, '(?is)^(https?://[^/?#]+)', 1)) || regexp_extract(url, '(?is)^https?://[^/?#]+([^#]*)', 1) AS url
          FROM trimmed WHERE quality IN (0, 1) AND regexp_matches(url, '(?is)^https?://[^/?#]+'))
SELECT url, arg_max(quality, review_id), count(*) FROM pages GROUP BY url
