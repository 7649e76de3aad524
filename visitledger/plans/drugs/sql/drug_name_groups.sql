-- Two spellings are one edit apart if cutting some place out of the longer, or of both, leaves the
-- same text. levenshtein() is of no use here, as it counts bytes.
WITH RECURSIVE entries AS (
  SELECT DISTINCT hospcode, icode, translate(lower(name), ' ,', '') AS spelling
  FROM drugitems WHERE icode IS NOT NULL AND spelling <> ''
), spellings AS (
  SELECT spelling, length(spelling) AS n, regexp_replace(spelling, '\D', '', 'g') AS digits,
         count(DISTINCT hospcode) AS facilities
  FROM entries GROUP BY spelling
), edits AS (
  SELECT a.spelling AS one, b.spelling AS other
  FROM (SELECT *, unnest(generate_series(1, n)) AS i FROM spellings) a
  JOIN spellings b ON a.digits = b.digits AND b.n >= 10 AND a.n - b.n IN (0, 1)
  WHERE left(a.spelling, i - 1) = left(b.spelling, i - 1)
    AND right(a.spelling, a.n - i) = right(b.spelling, a.n - i)
), reach(spelling, reached) AS (
  SELECT spelling, spelling FROM spellings
  UNION
  SELECT spelling, other
  FROM reach JOIN (FROM edits UNION SELECT other, one FROM edits) ON one = reached
), named AS (
  SELECT r.spelling, first(reached ORDER BY facilities DESC, reached) AS common_name,
         count(*) AS n_spellings
  FROM reach r JOIN spellings s ON s.spelling = reached GROUP BY ALL
), used AS (
  SELECT common_name, sum(qty) AS qty
  FROM (SELECT DISTINCT hospcode, icode, common_name FROM entries JOIN named USING (spelling))
  JOIN opitemrece USING (hospcode, icode) GROUP BY ALL
)
SELECT hospcode, icode, spelling, common_name, n_spellings, coalesce(qty, 0)::BIGINT AS group_qty
FROM entries JOIN named USING (spelling) LEFT JOIN used USING (common_name)
