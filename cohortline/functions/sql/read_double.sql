(CASE
    WHEN regexp_full_match($cell, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
        AND isfinite(try_cast($cell AS DOUBLE))
    THEN try_cast($cell AS DOUBLE)
END)
