-- needs: sat_order_core
SELECT * FROM sat_order_core
