-- Share of subscription rows renewed per plan, with the plan's unique type.
SELECT s.formulaid,
       (SELECT CASE WHEN count(DISTINCT f.formulatype) = 1 THEN max(f.formulatype) END
        FROM formula f WHERE f.formulaid = s.formulaid) AS formulatype,
       count(*) AS subscriptions, count(renewaldate) AS renewed,
       count(renewaldate) / count(*) AS renewal_share
FROM subscriptions s GROUP BY s.formulaid
