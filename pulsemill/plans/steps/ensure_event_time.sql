SELECT * FROM {{exported}}
