SELECT id, host_id, city, nights, price, price * nights AS revenue FROM homes JOIN nights USING (id)
