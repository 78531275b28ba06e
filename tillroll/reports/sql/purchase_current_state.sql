SELECT * FROM purchase_state
