-- uses: premise_parts, flat_windows
WITH items AS (
  SELECT construction_object_id, stage, premise_from AS premise_no,
         list_filter(list_transform(string_split(side, ','), lambda x: trim(x)), lambda x: x <> '') AS its
  FROM flat_windows WHERE premise_from IS NOT NULL
), flat_items AS (
  SELECT construction_object_id, stage, premise_no, unnest(coalesce(its, [])) AS item FROM items
), premises AS (
  SELECT DISTINCT construction_object_id, stage, premise_no FROM items
), agg AS (
  SELECT construction_object_id, stage, premise_no,
         array_to_string(list_sort(list(item)), ',') AS sides,
         array_to_string(list_sort(list(DISTINCT item)), ',') AS distinct_sides,
         CAST(count(DISTINCT item) AS INTEGER) AS side_count
  FROM flat_items GROUP BY ALL
)
SELECT p.construction_object_id, p.stage, p.premise_no, coalesce(a.sides, '') AS sides,
       coalesce(a.distinct_sides, '') AS distinct_sides, CAST(coalesce(a.side_count, 0) AS INTEGER) AS side_count
FROM premises p LEFT JOIN agg a
  ON a.construction_object_id = p.construction_object_id AND a.stage = p.stage AND a.premise_no = p.premise_no
