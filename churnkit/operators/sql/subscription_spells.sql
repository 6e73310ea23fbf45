-- Uninterrupted runs of subscribed days per customer, and the gaps between them.
WITH terms AS (SELECT * FROM subscriptions WHERE startdate <= enddate),
marked AS (
  SELECT *, coalesce(startdate > 1 + max(enddate) OVER (
           PARTITION BY customerid ORDER BY startdate, enddate, subscriptionid
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
  FROM terms),
placed AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (
           PARTITION BY customerid ORDER BY startdate RANGE UNBOUNDED PRECEDING) AS spell_no
  FROM marked),
spells AS (
  SELECT customerid, spell_no, min(startdate) AS spell_start, max(enddate) AS spell_end,
         count(DISTINCT subscriptionid) AS subscriptions
  FROM placed GROUP BY customerid, spell_no)
SELECT customerid, CAST(spell_no AS BIGINT) AS spell_no, spell_start, spell_end, spell_end - spell_start AS spell_days, subscriptions,
       spell_start - lag(spell_end) OVER (PARTITION BY customerid ORDER BY spell_no) - 1 AS gap_days
FROM spells
