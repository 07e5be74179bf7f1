-- Typed view of every distinct message of the quote topic (DuckDB over `quote_messages`):
-- trimmed text, integer rank, exact decimals with K/M/B/T expanded, the UUID event time and the
-- quote identity (32 lower-case hex digits of a version-1 UUID).
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM quote_messages
           WHERE topic = 'current_coin_prices_topic'),
     p AS (SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", try(decode(value)) AS v FROM m),
     o AS (SELECT "partition", "offset", "timestamp",
                  CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM p),
     f AS (SELECT "partition", "offset", "timestamp",
                  json_extract_string(j, '$.Name') AS name_t,
                  json_extract_string(j, '$.Rank') AS rank_t,
                  json_extract_string(j, '$.Symbol') AS symbol_t,
                  json_extract_string(j, '$.Price') AS price_t,
                  json_extract_string(j, '$."Market Cap"') AS cap_t,
                  json_extract_string(j, '$.Volume') AS volume_t,
                  json_extract_string(j, '$."Change (1h)"') AS c1_t,
                  json_extract_string(j, '$."Change (24h)"') AS c24_t,
                  json_extract_string(j, '$."Change (7d)"') AS c7_t,
                  json_extract_string(j, '$.uuid') AS uuid
           FROM o),
     t AS (SELECT "partition", "offset", "timestamp", uuid,
                  regexp_replace(name_t, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name,
                  regexp_replace(symbol_t, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS symbol,
                  regexp_replace(rank_t, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS rank_s,
                  regexp_replace(regexp_replace(regexp_replace(price_t, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[$] *', ''), ',', '', 'g') AS price_s,
                  regexp_replace(regexp_replace(regexp_replace(cap_t, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[$] *', ''), ',', '', 'g') AS cap_s,
                  regexp_replace(regexp_replace(regexp_replace(volume_t, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[$] *', ''), ',', '', 'g') AS volume_s,
                  regexp_replace(c1_t, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c1_s,
                  regexp_replace(c24_t, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c24_s,
                  regexp_replace(c7_t, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c7_s,
                  regexp_replace(regexp_replace(regexp_replace(regexp_replace(uuid, '^urn:', ''), '^uuid:', ''), '^[{]+|[}]+$', '', 'g'), '-', '', 'g') AS nd
           FROM f)
SELECT "partition", "offset", "timestamp", symbol, name,
       CASE WHEN regexp_full_match(rank_s, '[0-9]+') THEN TRY_CAST(rank_s AS BIGINT) END AS rank,
       CASE WHEN regexp_full_match(price_s, '[0-9]*[.]?[0-9]*') AND regexp_matches(price_s, '[0-9]')
            THEN TRY_CAST(price_s AS DECIMAL(38, 12)) END AS price,
       CASE WHEN regexp_full_match(cap_s, '[0-9]*[.]?[0-9]*[KMBT]?') AND regexp_matches(cap_s, '[0-9]')
            THEN TRY_CAST(regexp_replace(cap_s, '[KMBT]$', '')
                          || CASE right(cap_s, 1) WHEN 'K' THEN 'E3' WHEN 'M' THEN 'E6' WHEN 'B' THEN 'E9'
                                                  WHEN 'T' THEN 'E12' ELSE '' END AS DECIMAL(38, 2)) END AS market_cap,
       CASE WHEN regexp_full_match(volume_s, '[0-9]*[.]?[0-9]*') AND regexp_matches(volume_s, '[0-9]')
            THEN TRY_CAST(volume_s AS DECIMAL(38, 2)) END AS volume,
       CASE WHEN regexp_full_match(c1_s, '[+-]?[0-9]*[.]?[0-9]*') AND regexp_matches(c1_s, '[0-9]')
            THEN TRY_CAST(c1_s AS DECIMAL(12, 4)) END AS change_1h,
       CASE WHEN regexp_full_match(c24_s, '[+-]?[0-9]*[.]?[0-9]*') AND regexp_matches(c24_s, '[0-9]')
            THEN TRY_CAST(c24_s AS DECIMAL(12, 4)) END AS change_24h,
       CASE WHEN regexp_full_match(c7_s, '[+-]?[0-9]*[.]?[0-9]*') AND regexp_matches(c7_s, '[0-9]')
            THEN TRY_CAST(c7_s AS DECIMAL(12, 4)) END AS change_7d,
       CASE WHEN regexp_full_match(nd, '[0-9a-fA-F]{12}1[0-9a-fA-F]{19}')
            THEN make_timestamp((('0x' || substr(nd, 14, 3) || substr(nd, 9, 4) || substr(nd, 1, 8))::BIGINT
                                 - 122192928000000000) // 10)
       END AS event_time,
       CASE WHEN regexp_full_match(nd, '[0-9a-fA-F]{12}1[0-9a-fA-F]{19}') THEN lower(nd) END AS quote_id
FROM t
