SELECT DISTINCT pid
FROM exclusions
WHERE form_table = 'datos_clinicos' AND pid NOT IN ('-', 'NS/NC')
