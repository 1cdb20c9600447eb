-- needs: customer_history
SELECT * FROM dim_c
