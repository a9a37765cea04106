FROM release_weekly_reports WHERE release_date = DATE '2023-02-24'
