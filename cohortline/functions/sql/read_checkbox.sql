(CASE $cell WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END)
