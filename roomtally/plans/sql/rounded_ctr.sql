-- The enclosing row's clicks / impressions. Whole numbers keep the rounding exact.
SELECT (CASE WHEN impressions = 0 THEN 0
             ELSE (20000 * clicks + impressions) // (2 * impressions)
        END::DECIMAL(14, 0) * 0.0001)::DECIMAL(14, 4)
