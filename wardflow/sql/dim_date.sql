SELECT date_sk, full_date, day, month, year, weekday FROM dim_date
