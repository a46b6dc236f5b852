SELECT * FROM {{valid}}
