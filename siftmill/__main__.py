from siftmill.cli import main

raise SystemExit(main())
