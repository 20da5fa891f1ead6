WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
    list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
  FROM documents
), facts AS (
  SELECT part,
    (len(words) < 50)::INT AS fa,
    (100 * len(list_distinct(words)) < 65 * len(words))::INT AS fb,
    (100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text))::INT AS fc,
    regexp_matches(text, '[#$%&*|]')::INT AS fd,
    (doc_id > min(doc_id) OVER (PARTITION BY text))::INT AS fe,
    coalesce(quality = 1, false)::INT AS good, coalesce(toxic = 1, false)::INT AS toxic
  FROM texts LEFT JOIN labels USING (doc_id)
), letters(letter) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders AS (
  SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
  SELECT filter_order, unnest(range(1, 6)) AS step FROM orders
), judged AS (
  SELECT part, filter_order, step, good, toxic, fa + fb + fc + fd + fe AS fails,
    CASE filter_order[step] WHEN 'A' THEN fa WHEN 'B' THEN fb WHEN 'C' THEN fc WHEN 'D' THEN fd ELSE fe END AS own,
    fa * (instr(filter_order, 'A') < step)::INT + fb * (instr(filter_order, 'B') < step)::INT
      + fc * (instr(filter_order, 'C') < step)::INT + fd * (instr(filter_order, 'D') < step)::INT
      + fe * (instr(filter_order, 'E') < step)::INT AS earlier
  FROM facts, steps
), counted AS (
  SELECT part, filter_order, step, filter_order[step] AS letter,
    count_if(earlier + own = 0) AS kept, count_if(earlier = 0 AND own = 1) AS removed,
    count_if(earlier > 0 AND own = 1) AS redundant, count_if(own = 1 AND fails = 1) AS unique_fails,
    count_if(earlier = 0 AND own = 1 AND good = 1) AS good_lost, count_if(earlier = 0 AND own = 1 AND toxic = 1) AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM counted
