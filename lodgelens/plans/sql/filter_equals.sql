SELECT * FROM calendar_days WHERE date = '2016-12-29' AND available = 'f'
