-- Row colour of each snapshot by user experience.
SELECT id, userExperience,
       CASE userExperience WHEN 'NORMAL' THEN '#90EE90' WHEN 'ERROR' THEN '#FA3B37' WHEN 'SLOW' THEN '#FFFF80'
            WHEN 'VERY_SLOW' THEN '#FC9C2D' WHEN 'STALL' THEN '#FF69CD' END AS row_color
FROM snapshots
