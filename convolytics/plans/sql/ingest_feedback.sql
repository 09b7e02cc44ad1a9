SELECT * FROM fb_ok
