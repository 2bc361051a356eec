-- uses: premise_parts, sellable, scope_sets, sellable_summary
SELECT construction_object_id, stage, "set", lots FROM sellable_summary
