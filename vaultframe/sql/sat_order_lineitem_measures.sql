-- needs: sat_line_measures
SELECT * FROM sat_line
