-- The enclosing row's revenue / spend. Whole numbers keep the rounding exact.
SELECT (CASE WHEN spend = 0 THEN 0
             ELSE ((revenue * 2000000)::HUGEINT + (spend * 10000)::HUGEINT)
                  // (spend * 20000)::HUGEINT
        END::DECIMAL(20, 0) * 0.01)::DECIMAL(20, 2)
