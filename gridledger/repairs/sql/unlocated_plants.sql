SELECT * FROM plants WHERE county_name = 'NA'
