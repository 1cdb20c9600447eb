-- needs: customer_history
SELECT * FROM pit_c
