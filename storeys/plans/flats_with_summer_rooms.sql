-- uses: premise_parts, sellable
SELECT construction_object_id, stage, model_version_element_id, lot_no, summer_area,
       list_contains(flags, 'Терраса на кровле') AS roof_terrace,
       list_contains(flags, 'Терраса на земле') AS ground_terrace,
       list_contains(flags, 'Балкон') AS balcony,
       list_contains(flags, 'Лоджия (холодная)') AS cold_loggia,
       list_contains(flags, 'Лоджия (теплая)') AS warm_loggia
FROM sellable WHERE "set" = 'flat' AND summer_area > 0
