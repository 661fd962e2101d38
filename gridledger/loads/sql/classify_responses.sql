SELECT response_id, endpoint, plant_id, outcome, records FROM {{judged_responses}}
