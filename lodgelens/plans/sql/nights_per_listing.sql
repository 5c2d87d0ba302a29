SELECT id AS listing_id, nights FROM nights
