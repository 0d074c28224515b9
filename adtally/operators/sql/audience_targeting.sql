WITH {{_daily}},
weights AS (
  SELECT ad_id, funding_entity, affiliation_party, sum(impressions_mid) AS w FROM daily GROUP BY ALL HAVING sum(impressions_mid) <> 0
),
pairs AS (
  SELECT ad_id, age, gender, coalesce(sum(percentage), 0) AS p
  FROM (SELECT *, max(batch_id) OVER (PARTITION BY ad_id) AS latest FROM ad_demographics)
  WHERE batch_id IS NOT DISTINCT FROM latest GROUP BY ALL
),
mixes AS (SELECT *, p / sum(p) OVER (PARTITION BY ad_id) AS share FROM pairs QUALIFY sum(p) OVER (PARTITION BY ad_id) <> 0),
reached AS (SELECT w.*, age, gender, share FROM weights w JOIN mixes USING (ad_id)),
funders AS (
  SELECT funding_entity, max(affiliation_party) AS party, count(*) AS ads, sum(w) AS w
  FROM weights WHERE ad_id IN (SELECT ad_id FROM mixes) GROUP BY funding_entity
),
overall AS (
  SELECT r.funding_entity, age, gender, sum(r.w * share) / any_value(f.w) AS share
  FROM reached r JOIN funders f ON f.funding_entity IS NOT DISTINCT FROM r.funding_entity GROUP BY r.funding_entity, age, gender
)
SELECT f.funding_entity, f.party AS affiliation_party, f.ads, f.w AS impressions_mid, sum(r.w * least(r.share, o.share)) / f.w AS overlap
FROM funders f JOIN reached r ON r.funding_entity IS NOT DISTINCT FROM f.funding_entity
JOIN overall o ON o.funding_entity IS NOT DISTINCT FROM r.funding_entity
  AND o.age IS NOT DISTINCT FROM r.age AND o.gender IS NOT DISTINCT FROM r.gender
GROUP BY f.funding_entity, f.party, f.ads, f.w
