-- needs: customer_history
SELECT * FROM bv
