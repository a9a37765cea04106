try(make_date(
    nullif(try_cast(regexp_extract($cell, '^ *\d\d?- *\d\d?- *(\d{1,4})', 1) AS INTEGER), 0),
    try_cast(regexp_extract($cell, '^ *\d\d?- *(\d\d?)-', 1) AS INTEGER),
    try_cast(regexp_extract($cell, '^ *(\d\d?)-', 1) AS INTEGER)
))
