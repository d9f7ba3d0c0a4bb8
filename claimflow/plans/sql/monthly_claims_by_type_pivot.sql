-- with silver
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month,
       count(*) FILTER (WHERE claim_type = 'Collision') AS collision,
       count(*) FILTER (WHERE claim_type = 'Theft') AS theft,
       count(*) FILTER (WHERE claim_type = 'Fire') AS fire,
       count(*) FILTER (WHERE claim_type = 'Flood') AS flood,
       count(*) FILTER (WHERE claim_type = 'Injury') AS injury,
       count(*) FILTER (WHERE claim_type = 'Wind') AS wind,
       count(*) FILTER (WHERE claim_type = 'Water Damage') AS water_damage,
       count(*) FILTER (WHERE claim_type IS NULL OR claim_type NOT IN ('Collision','Theft','Fire','Flood','Injury','Wind','Water Damage')) AS other
FROM silver WHERE claim_date IS NOT NULL GROUP BY 1
