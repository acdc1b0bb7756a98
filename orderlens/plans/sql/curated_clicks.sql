-- Raw clicks without the signed-out placeholder user.
SELECT user_id, sku_id, request_time FROM click_log WHERE user_id IS DISTINCT FROM '-'
