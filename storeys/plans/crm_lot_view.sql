-- uses: premise_parts, sellable
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY construction_object_id, stage, premise_no
           ORDER BY full_area DESC NULLS LAST,
                    list_position(['flat', 'retail', 'pantry', 'parking'], "set"),
                    model_version_element_id) AS rn
  FROM sellable WHERE premise_no IS NOT NULL
)
SELECT construction_object_id, stage, premise_no,
       CASE destination WHEN 'Жилье' THEN 'Квартира' WHEN 'Кладовки' THEN 'Кладовая'
                        WHEN 'Паркинг' THEN 'Паркинг' WHEN 'Ритейл' THEN 'Офис' ELSE kind END AS kind,
       section_no,
       CASE WHEN regexp_full_match(split_part(lot_no, '.', 2), '-?[0-9]+')
            AND len(string_split(lot_no, '.')) >= 2
            THEN TRY_CAST(split_part(lot_no, '.', 2) AS INTEGER) END AS floor,
       CASE WHEN kind = 'Машино-место' THEN position ELSE lot_index END AS lot_index,
       rooms,
       CASE WHEN kind = 'Машино-место' THEN area ELSE full_area END AS total_area,
       indoor_area, balcony_area,
       coalesce(warm_loggia_area, 0.0) + coalesce(cold_loggia_area, 0.0) AS loggia_area,
       terrace_area, sales_type, flat_type
FROM ranked WHERE rn = 1
