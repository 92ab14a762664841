from rostervault.cli.main import main

raise SystemExit(main())
