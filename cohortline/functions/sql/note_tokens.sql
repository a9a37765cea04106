[
    split_part($cell, '@', 1),
    split_part($cell, '@', 2),
    regexp_extract($cell, '(?s)^[^@]*@[^@]*@(.*)', 1)
]
