SELECT DISTINCT *, epoch_us(received_at) - epoch_us(bowled_at) > 600000000 AS late FROM ball_feed
