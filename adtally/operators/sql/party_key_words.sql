WITH party AS (
  SELECT funding_entity, max(affiliation_party) AS p FROM funding_entity_affiliations
  WHERE funding_entity IN (SELECT funding_entity FROM ads) GROUP BY funding_entity HAVING max(affiliation_party) IS NOT NULL
),
used AS (
  SELECT DISTINCT a.funding_entity, party.p,
    unnest(regexp_extract_all(lower(coalesce(creative_body, '') || ' ' || coalesce(transcript, '')), '\p{L}+')) AS word
  FROM ads a JOIN party USING (funding_entity) LEFT JOIN ad_transcripts t ON t.ad_id = a.id
),
sizes AS (SELECT p, count(*) AS n, (SELECT count(*) FROM party) - count(*) AS others FROM party GROUP BY p),
counts AS (
  SELECT p, word, count(*) AS f, sum(count(*)) OVER (PARTITION BY word) - count(*) AS o FROM used GROUP BY p, word
),
scored AS (
  SELECT p, word, f, n, others, o,
    row_number() OVER (PARTITION BY p ORDER BY f * greatest(others, 1) - o * n DESC, word COLLATE "binary") AS word_rank
  FROM counts JOIN sizes USING (p) WHERE f * greatest(others, 1) - o * n > 0
)
SELECT p AS affiliation_party, CAST(word_rank AS INTEGER) AS word_rank, word, f AS funders, f / n AS party_share,
  CASE WHEN others > 0 THEN o / others ELSE 0.0 END AS other_share,
  f / n - CASE WHEN others > 0 THEN o / others ELSE 0.0 END AS score
FROM scored WHERE word_rank <= 20
