nullif(try_cast(regexp_extract($cell, '^[ \t]*([+-]?\d+)[ \t]*$', 1) AS INTEGER), -2147483648)
