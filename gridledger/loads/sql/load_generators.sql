SELECT *, false AS is_new FROM generators
UNION ALL
SELECT *, true FROM {{new_generator_rows}} ANTI JOIN generators USING (plant_id, gen_id)
