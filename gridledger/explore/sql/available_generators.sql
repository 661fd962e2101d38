SELECT * FROM generators g
WHERE EXISTS (FROM status_intervals i
              WHERE i.plant_id = g.plant_id AND i.gen_id = g.gen_id AND status IN ('OP', 'SB')
                AND DATE '2021-12-01' BETWEEN start_month AND end_month)
