WITH source AS {{stored}}
SELECT * FROM {{ungated_report}}
