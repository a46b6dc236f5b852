WITH readings AS (
    SELECT device_id, device_type, event_time, max(value) AS value
    FROM {{stored}}
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT
    motion.event_id,
    motion.device_id,
    motion.event_time,
    motion.value,
    thermo.value AS temperature,
    thermo.event_time AS temperature_time,
    hygro.value AS humidity,
    hygro.event_time AS humidity_time
FROM (FROM {{stored}} WHERE device_type = 'presence_beam' AND event_time IS NOT NULL) AS motion
ASOF LEFT JOIN (FROM readings WHERE device_type = 'thermo_probe') AS thermo
    ON motion.device_id = thermo.device_id AND motion.event_time >= thermo.event_time
ASOF LEFT JOIN (FROM readings WHERE device_type = 'hygro_probe') AS hygro
    ON motion.device_id = hygro.device_id AND motion.event_time >= hygro.event_time
