-- uses: premise_parts, sellable
WITH g AS (
  SELECT construction_object_id, stage, lot_no, min(sales_rooms) AS sales_rooms,
         list_filter([CASE WHEN bool_or(list_contains(flags, 'Антресоль')) THEN 'Антресоль' END, CASE WHEN bool_or(list_contains(flags, 'Второй свет')) THEN 'Второй свет' END, CASE WHEN bool_or(list_contains(flags, 'Дуплекс')) THEN 'Дуплекс' END, CASE WHEN bool_or(list_contains(flags, 'Летняя кухня на крыше')) THEN 'Летняя кухня на крыше' END, CASE WHEN bool_or(list_contains(flags, 'Отдельный вход')) THEN 'Отдельный вход' END, CASE WHEN bool_or(list_contains(flags, 'Пентхаус')) THEN 'Пентхаус' END, CASE WHEN bool_or(list_contains(flags, 'С цокольным этажом')) THEN 'С цокольным этажом' END, CASE WHEN bool_or(list_contains(flags, 'Свободная планировка')) THEN 'Свободная планировка' END, CASE WHEN bool_or(list_contains(flags, 'Терраса на земле')) THEN 'Терраса на земле' END, CASE WHEN bool_or(list_contains(flags, 'Терраса на кровле')) THEN 'Терраса на кровле' END], lambda x: x IS NOT NULL) AS features
  FROM sellable WHERE "set" = 'flat' AND lot_no IS NOT NULL
  GROUP BY ALL
)
SELECT construction_object_id, stage, lot_no, sales_rooms, CAST(len(features) AS INTEGER) AS feature_count, features
FROM g WHERE sales_rooms = 1 AND len(features) >= 1
