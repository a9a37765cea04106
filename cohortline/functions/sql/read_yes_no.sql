(CASE $cell WHEN 'Sí' THEN true WHEN 'No' THEN false END)
