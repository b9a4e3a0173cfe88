SELECT * FROM message_behaviors
