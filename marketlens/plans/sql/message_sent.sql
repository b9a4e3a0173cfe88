SELECT * FROM message_sent
