SELECT term || chr(9) || df AS line FROM vocabulary ORDER BY df DESC, term LIMIT 100
