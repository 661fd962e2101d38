SELECT seq, response_id, record_no, plant_id,
       item ->> 'period' AS period,
       item ->> 'state' AS state,
       item ->> 'fuel2002' AS fuel_code,
       item ->> 'primeMover' AS prime_mover,
       item ->> 'generation' AS net_generation,
       item ->> 'gross-generation' AS gross_generation,
       item ->> 'generation-units' AS net_units,
       item ->> 'gross-generation-units' AS gross_units
FROM {{response_records}} WHERE endpoint = 'production'
