-- needs: lnk_order_customer
SELECT * FROM lnk_oc
